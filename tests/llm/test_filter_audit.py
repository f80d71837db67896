"""The filter audit against filters that are really applied in every order."""

import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from knightshift.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int"


def fails(text, seen):
    """Letters of the filters that a text fails."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text), "E": text in seen}
    return {name for name, failed in checks.items() if failed}


def applied(rows, labels):
    """(part, order, step) -> the counts of the result's columns."""
    marks, seen, failed = {d: (q, t) for d, q, t in labels}, set(), []
    for doc_id, text, lang in sorted(rows, key=lambda r: r[0]):
        failed.append((lang or "", fails(text or "", seen), *marks.get(doc_id, (None, None))))
        seen.add(text or "")
    out, shapley = {}, Counter()
    for part in {f[0] for f in failed}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in failed if f[0] == part]
            for step, name in enumerate(order, 1):
                removed, own = [f for f in left if name in f[1]], [f for f in failed if f[0] == part and name in f[1]]
                left = [f for f in left if name not in f[1]]
                shapley[part, name] += len(removed)
                out[part, order, step] = (len(left), len(removed), len(own) - len(removed), sum(f[1] == {name} for f in own),
                                          sum(f[2] == 1 for f in removed), sum(f[3] == 1 for f in removed))
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


@pytest.fixture(scope="module")
def rows(docs):
    """The odd texts, and copies whose smallest id comes last."""
    kept = [(r.doc_id, r.text, r.lang) for r in docs.collect()]
    copied = " ".join(f"w{i}" for i in range(250))
    return kept + [(1000 - i, copied, ("en", "de", None, "")[i % 4]) for i in range(40)] + [(2000, "RARE & WORDS", "fr"), (-1, "", "en")]


def save(spark, rows, path, files):
    for i in range(files):
        spark.createDataFrame(rows[i::files][::-1], "doc_id long, text string, lang string").coalesce(1).write.mode("append").parquet(path)


def result(df):
    found = df.collect()
    assert len(found) == len({tuple(r)[:3] for r in found})
    return {tuple(r)[:3]: tuple(r)[3:] for r in found}


def test_audit_over_several_batches(spark, rows, scratch):
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 1000, 2)] + [(1, None, 1), (999, 1, None)]
    # Files are read in the order they were written, so most copies arrive before the smaller ids.
    for part in range(0, len(rows), 20):
        save(spark, rows[part:part + 20], f"{scratch}/docs.parquet", 1)
    found = filter_audit.audited(spark, f"{scratch}/docs.parquet", spark.createDataFrame(labels, LABELS), batches=3)
    assert result(found) == applied(rows, labels)


def test_new_files_and_repeated_batches(spark, rows, scratch):
    labels = spark.createDataFrame([], LABELS)
    path, root = f"{scratch}/docs.parquet", f"{scratch}/audit"
    save(spark, rows[60:], path, 2)
    filter_audit.audited(spark, path, labels, root=root)
    save(spark, rows[:60], path, 1)
    assert result(filter_audit.audited(spark, path, labels, root=root)) == applied(rows, [])
    # A batch that ran already is counted once, whatever is written after it.
    audit = filter_audit.Audit(spark, root, labels, filter_audit.FILTERS)
    audit.add(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"), len(filter_audit.committed_folders(spark, f"{root}/changes")) - 1)
    assert result(filter_audit.effects(audit.counts(), "ABCDE")) == applied(rows, [])


def test_empty_table_in_one_file(spark, scratch):
    columns = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    pq.write_table(columns.empty_table(), f"{scratch}/docs.parquet")
    assert filter_audit.audited(spark, f"{scratch}/docs.parquet", spark.createDataFrame([], LABELS)).count() == 0
