"""The Merkle manifest against trees built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from quarry.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}"
                       for v in (row.doc_id, row.source, row.lang, row.n_chars, row.text)))


def plain_root(digests):
    while len(digests) > 1:
        digests = [sha("".join(digests[i:i + 3])) for i in range(0, len(digests), 3)]
    return digests[0]


def proved(docs):
    rows = manifest.with_proofs(docs.withColumn("leaf", manifest.document_leaf()))
    return rows.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof")))


def test_proofs_lead_to_the_plain_root(spark):
    # Sources of 1, 2, 9, 10 and 800 documents; the last tree is high enough for ancestors that enter the join several times.
    sizes = {None: 2, "a": 1, "b": 9, "z": 10, "é": 800}
    rows = [(i, f"text {s} {i}", "en", s, None) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    leaves = {s: [plain_leaf(r) for r in sorted(docs.collect()) if r.source == s] for s in sizes}
    subroots = {s: plain_root(leaves[s]) for s in sizes}
    root = plain_root([subroots[s] for s in sizes])
    got = proved(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.leaf.hex() == leaves[r.source][r.doc_id] and r.subroot.hex() == subroots[r.source]
        assert r.root.hex() == r.folded.hex() == root


def test_an_altered_document_does_not_fold_to_the_root(spark, odd):
    leaves = odd.select("doc_id", "source", manifest.document_leaf().alias("leaf"),
                        manifest.document_leaf(F.concat(F.col("text"), F.lit("."))).alias("now"))
    for r in manifest.with_proofs(leaves).select("doc_id", "root", manifest.folded(F.col("now"), F.col("proof"))).collect():
        assert (r[1] == r[2]) == (r.doc_id == 0)  # the null text stays as it was


def test_odd_rows(odd, nothing):
    found = proved(odd.withColumn("root", F.lit("mine"))).collect()
    assert len(found) == odd.count() and all(r.folded == r.root for r in found)
    assert {r.kept for r in found} == {"mine"}
    assert proved(nothing).count() == 0
    no_ids = odd.withColumn("doc_id", F.lit(None).cast("long")).withColumn("source", F.lit(None).cast("string"))
    assert {r.folded == r.root for r in proved(no_ids).collect()} == {True}
