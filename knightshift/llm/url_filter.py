"""URL filter: rules for hosts and paths, and a classifier for all other addresses.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained on a small table of labelled URLs.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Words of site names that mark gambling, adult, scam and advertising sites.
UNWANTED = """casino poker roulette slots jackpot betting bets bingo lottery adult porn xxx sex escort nude webcam
viagra cialis pills pharmacy drugs steroids replica payday loans cash getrich forex doubler warez crack keygen
torrent serials spam seolinks linkfarm backlinks ads adserver banner tracker popup bonus jackpots
clickbait phishing prize winner malware""".split()
#: Words of ordinary site names.
WANTED = """news daily times herald journal magazine library museum school college university science physics
history archive garden kitchen recipes travel weather sports football chess music theatre film books reader writer
forum community village city council health clinic hospital law court business market bank software python linux
docs wiki photos nature river mountain ocean north south green white stone bridge""".split()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The default training table (url, label): made-up addresses around known words, label 1 for unwanted sites."""
    forms = ["https://{0}.example.com/en/1", "http://www.{0}-site.example.net/de/20.html", "http://the{0}.example.com/fr/3/",
             "https://m.my-{0}.example.org/{0}/?page=3", "https://best-{0}.example.net/es/4", "https://{0}24.example.org/"]
    rows = [(form.format(word), float(label)) for label, words in enumerate((WANTED, UNWANTED))
            for word in words for form in forms]
    return spark.createDataFrame(rows, "url string, label double")


def host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z lower-cased; empty without `://`."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def ngrams(text: Column, size: int) -> Column:
    """All pieces of `size` characters, each one once."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(size))))


def with_grams(urls: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """The URLs with host, path and `grams`: host and path stay apart, all punctuation is alike, and so are all numbers."""
    parts = urls.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    plain = {kind: F.regexp_replace(F.regexp_replace(F.concat(F.lit("."), part, F.lit(".")), r"[\x00-\x2F:-@\[-`{-\x7F]+", "."),
                                    r"\d+", "0") for kind, part in (("h", "host"), ("p", "path"))}
    grams = [F.transform(ngrams(text, n), lambda g, k=kind: F.concat(F.lit(k), g))
             for kind, text in plain.items() for n in sizes]
    return parts.withColumn("grams", F.concat(*grams))


def fits(rule: str) -> Column:
    """Whether a rule `host/path` holds: the same host or one below it, and a path that starts with the rule's."""
    at = rule.index("/")
    name, start = rule[:at], rule[at:]
    return ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(start)


def judged(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, sizes: tuple[int, ...] = (3, 4, 5),
           buckets: int = 1 << 15, penalty: float = 0.001, unwanted: float = 0.1) -> DataFrame:
    """Per page (page_id, url): page_id, host, path, rule, verdict and score.

    `rules` map `host/path` to `allow` or `block`; the longest one that fits
    decides. Where none fits, `rule` is null and the classifier decides:
    `score` is its probability of an unwanted site, and 0.5 or more blocks. A
    null url, or one without `://`, has an empty host and path and is judged
    like any other. Other columns are ignored; repeated rows are judged each.
    `unwanted` is the share of unwanted sites to expect: the rows of
    `labelled` are weighted to it, so an address that resembles none of them
    is let through.
    """
    weight = F.when(F.col("label") == 1, unwanted).otherwise(1 - unwanted)
    known = with_grams(labelled or labelled_urls(pages.sparkSession), sizes).select("grams", "label", weight.alias("weight"))
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True),
        LogisticRegression(regParam=penalty, maxIter=50, weightCol="weight"),
    ]).fit(known)
    scored = model.transform(with_grams(pages.select("page_id", "url"), sizes))
    score = vector_to_array("probability")[1]
    # The first rule that fits is the longest one.
    rule = F.coalesce(*[F.when(fits(r), r) for r in sorted(rules, key=len, reverse=True)], F.lit(None).cast("string"))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()],
                         F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW))
    return scored.select("page_id", "host", "path", rule.alias("rule"), score.alias("score")).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
