"""Column expressions that read PGN text: tags, movetext and move tokens.

Everything here is a Column -> Column function built from Spark SQL
built-ins, so parsing runs inside the JVM and Catalyst can prune the tags
and tokens a report does not read.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four game termination markers of PGN.
RESULT_TOKENS = ("1-0", "0-1", "1/2-1/2", "*")

# A tag line: `[Name "value"`; values may contain \" and \\ escapes.
_TAG_NAME = r"[A-Za-z0-9_]+"
_QUOTED = r'"([^"\\]*(?:\\.[^"\\]*)*)"'
# The leading block of lines that start with "[": the tag section.
_HEADER = r"^(?:\[[^\n]*(?:\n|$))*"


def normalize(value: Column) -> Column:
    """Drop byte order marks and carriage returns, so CR LF reads as LF."""
    return F.translate(value, "\r\ufeff", "")


def header(text: Column) -> Column:
    """The tag section: the run of lines starting with `[` at the top."""
    return F.regexp_extract(text, _HEADER, 0)


def movetext(text: Column) -> Column:
    """Everything after the tag section."""
    return F.regexp_replace(text, _HEADER, "")


def tag(head: Column, name: str) -> Column:
    """Value of tag `name` with escapes read; the last one wins; NULL if absent."""
    values = F.regexp_extract_all(
        head, F.lit(rf"(?m)^\[{name}\s+{_QUOTED}"), F.lit(1)
    )
    raw = F.try_element_at(values, F.lit(-1))
    return F.regexp_replace(raw, r"\\([\"\\])", "$1")


def rating(value: Column) -> Column:
    """A rating tag as bigint when it is all digits, else NULL."""
    return F.when(value.rlike("^[0-9]+$"), value.try_cast("bigint"))


def event_kind(event: Column) -> Column:
    """Second word of the Event text split on single spaces (`Blitz`)."""
    return F.get(F.split(event, " "), 1)


def event_mode(event: Column) -> Column:
    """First word of the Event text (`Rated`, `Casual`)."""
    return F.get(F.split(event, " "), 0)


def game_id(site: Column) -> Column:
    """Text after the last `/` of the Site URL."""
    return F.substring_index(site, "/", -1)


def strip_comments(moves: Column) -> Column:
    """Replace `{...}` and `;...` comments by a space (an open `{` runs to the end)."""
    return F.regexp_replace(moves, r"\{[^}]*(?:\}|$)|;[^\n]*", " ")


def _split_tokens(text: Column) -> Column:
    return F.split(F.trim(text), r"\s+")


def _main_line(tokens: Column) -> Column:
    """Drop every token inside parentheses, at any nesting depth."""
    start = F.struct(F.lit(0).alias("d"), F.array().cast("array<string>").alias("out"))

    def step(acc, t):
        d = acc["d"]
        return (
            F.when(t == "(", F.struct((d + 1).alias("d"), acc["out"].alias("out")))
            .when(
                t == ")",
                F.struct(F.greatest(d - 1, F.lit(0)).alias("d"), acc["out"].alias("out")),
            )
            .when(d == 0, F.struct(d.alias("d"), F.array_append(acc["out"], t).alias("out")))
            .otherwise(acc)
        )

    return F.aggregate(tokens, start, step, lambda acc: acc["out"])


def movetext_body(moves: Column) -> Column:
    """Movetext with comments, move numbers and NAGs `$n` (also glued, as in `1.e4$1`) replaced by spaces."""
    return F.regexp_replace(strip_comments(moves), r"\d+\.+|\$\d+", " ")


def body_tokens(body: Column) -> Column:
    """Main-line tokens of a movetext body (see `movetext_body`), result token included.

    Variations are dropped at any nesting depth; moves keep their marks as
    written. `body` should be a column reference, since it
    is read more than once.
    """
    plain = _split_tokens(body)
    nested = _main_line(_split_tokens(F.regexp_replace(body, r"([()])", " $1 ")))
    tokens = F.when(body.contains("(") | body.contains(")"), nested).otherwise(plain)
    return F.filter(tokens, lambda t: t != "")


def annotated_pieces(moves: Column) -> Column:
    """Moves, result tokens, parentheses and whole `{...}` comments of a movetext, in order.

    A comment is one piece whatever it contains, so its words never read as
    moves and its parentheses never open a variation. An unfinished comment,
    `;` comments, move numbers and NAGs are left out.
    """
    found = F.regexp_extract_all(
        moves, F.lit(r"\{[^}]*\}?|;[^\n]*|[()]|\d+\.+|\$\d+|(?:(?!\d+\.)[^\s(){;$])+"), F.lit(0))
    return F.filter(found, lambda t: ~t.rlike(r"^(\d+\.+|\$\d+|;[^\n]*|\{[^}]*)$"))


def annotated_tokens(pieces: Column) -> Column:
    """Main-line pieces (see `annotated_pieces`, read more than once): each comment follows its move."""
    return F.when(F.array_contains(pieces, "("), _main_line(pieces)).otherwise(
        F.filter(pieces, lambda t: t != ")"))


def is_comment(token: Column) -> Column:
    return token.startswith("{")


def main_line_tokens(moves: Column) -> Column:
    """Main-line tokens of movetext in one expression (for small inputs and tests)."""
    return body_tokens(movetext_body(moves))


def last_token(tokens: Column) -> Column:
    return F.try_element_at(tokens, F.lit(-1))


def terminal_result(last: Column) -> Column:
    """`last` (the final token) when it is a result marker, else NULL."""
    return F.when(last.isin(*RESULT_TOKENS), last)


def without_results(tokens: Column) -> Column:
    """Tokens with the result markers removed."""
    return F.filter(tokens, lambda t: ~t.isin(*RESULT_TOKENS))


def compat_movetext(text: Column) -> Column:
    """Non-tag, non-empty lines joined by single spaces."""
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda ln: (ln != "") & ~ln.rlike(rf'^\[{_TAG_NAME}\s+"'))
    return F.array_join(kept, " ")


def compat_tokens(moves: Column) -> Column:
    """Pieces of a single-space split that hold none of `.`, `{`, `}`, `%`.

    Empty pieces, leaked comment words and the result token all stay, which
    is how the original line-by-line parser counted plies.
    """
    return F.filter(F.split(moves, " "), lambda p: ~p.rlike(r"[.{}%]"))


def _compat_values(text: Column, name: str) -> Column:
    """Text between the first two quotes of the last `[name` line, NULL if none.

    An escaped quote ends the value, as in a reader that splits on quotes.
    """
    values = F.regexp_extract_all(text, F.lit(rf'(?m)^\[ *{name} *"([^"\n]*)'), F.lit(1))
    return F.try_element_at(values, F.lit(-1))


def compat_tag(text: Column, name: str) -> Column:
    """Text between the first two quotes of the last `[name` line, '' if none."""
    return F.coalesce(_compat_values(text, name), F.lit(""))


def compat_result(text: Column) -> Column:
    """Text between the first two quotes of the last `[Result` line, '' if none."""
    return compat_tag(text, "Result")


def compat_rating(text: Column, name: str) -> Column:
    """A rating tag read leniently: 0 when absent, NULL when not an integer, as when present but empty."""
    value = _compat_values(text, name)
    return F.when(value.isNull(), F.lit(0).cast("bigint")).otherwise(
        F.when(value.rlike("^[0-9]+$"), value.try_cast("bigint"))
    )


def strip_marks(token: Column) -> Column:
    """A move without check, mate and annotation marks `+ # ! ?`."""
    return F.translate(token, "+#!?", "")
