"""Export records without the names of closed accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightshift.operators import games as G

# A byte order mark or carriage return may stand before a tag; parsing ignores both.
_OPENING = r"^([\r\x{FEFF}]*\[(?:White|Black|Annotator)\s+)"
_QUOTED = r'"([^"\\]*(?:\\.[^"\\]*)*)"'
_HEADER = r"^(?:[\r\x{FEFF}]*\[[^\n]*(?:\n|$))*"


def named_in(line: Column) -> Column:
    """The names that a White, Black or Annotator line of a tag section may give: its value, for an annotator also the part after the last `/`."""
    value = F.regexp_replace(F.regexp_replace(F.regexp_extract(line, _OPENING + _QUOTED, 2), r"[\r\x{FEFF}]", ""), r"\\([\"\\])", "$1")
    last = F.when(line.contains("[Annotator"), F.substring_index(value, "/", -1))
    return F.filter(F.array(value, last), lambda name: name != "")


def without_names(records: DataFrame, closed: DataFrame) -> DataFrame:
    """Distinct records in which names of `closed` (name) are `?` in White, Black and Annotator tags; adds `names_removed`.

    Names are compared as exact text after reading escapes. All other
    characters stay, and a record that names no closed account is unchanged.
    """
    head = F.regexp_extract("value", _HEADER, 0)
    names = records.select("record_id", F.explode(F.flatten(F.transform(F.split(head, "\n"), named_in))).alias("name"))
    found = names.join(closed.distinct(), "name", "semi").groupBy("record_id").agg(F.collect_set("name").alias("_closed"))
    marked = G.distinct_records(records).join(found, "record_id", "left")
    hidden = F.transform(F.split(head, "\n"), lambda line: F.when(
        F.arrays_overlap(named_in(line), F.col("_closed")), F.regexp_replace(line, _OPENING + _QUOTED, '$1"?"')))
    lines = F.zip_with(F.split(head, "\n"), F.col("_hidden"), lambda line, new: F.coalesce(new, line))
    changed = marked.withColumn("_hidden", F.when(F.col("_closed").isNotNull(), hidden))
    rest = F.substr("value", F.length(head) + 1)
    return changed.withColumns({
        "value": F.when(F.col("_closed").isNull(), F.col("value")).otherwise(F.concat(F.array_join(lines, "\n"), rest)),
        "names_removed": F.coalesce(F.size(F.array_compact("_hidden")), F.lit(0)),
    }).drop("_closed", "_hidden")
