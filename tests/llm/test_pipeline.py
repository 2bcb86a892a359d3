"""The whole pipeline on stored documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from barnacle.llm.queries import table

CLASHING = ["n_words", "n_symbols", "Found_Items", "spans", "pattern_spans", "row", "fingerprint", "component_id", "_made"]


def test_stages_keep_the_columns_and_only_drop_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = table(spark, tables, "documents").withColumns({c: F.concat(F.lit(c), "doc_id") for c in CLASHING})
    schema, left = docs.schema.simpleString(), docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.schema.simpleString() == schema, name
        assert 0.5 * left < docs.count() <= left, name
        assert docs.filter(~F.forall(F.array(*[F.col(c) == F.concat(F.lit(c), "doc_id") for c in CLASHING]), lambda x: x)).count() == 0, name
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert ids.count() == docs.count() == corpus_pipeline.run(spark, tables).count()


def test_planted_copies_leaks_and_personal_data(spark, data_root):
    tables, stages = f"{data_root}/sf0.001", dict(corpus_pipeline.STAGES)
    prose = table(spark, tables, "documents").filter(F.length("text").between(500, 5000))

    def planted(text) -> object:
        return prose.withColumns({"doc_id": F.col("doc_id") + 10**9, "text": text})

    def ids(df) -> list[int]:
        return sorted(r["doc_id"] for r in df.select("doc_id").collect())

    unique = ids(stages["near duplicates"](spark, prose, tables))
    assert ids(stages["near duplicates"](spark, prose.union(planted(F.col("text"))), tables)) == unique

    item = table(spark, tables, "benchmark").filter(F.size(F.split("text", " ")) > 8).orderBy("item_id").first()["text"]
    clean = ids(stages["benchmark decontamination"](spark, prose, tables))
    assert clean and ids(stages["benchmark decontamination"](spark, prose.union(planted(F.concat("text", F.lit(f"\n{item}\n"), "text"))), tables)) == clean

    # An address made up for this test.
    masked = stages["personal data"](spark, planted(F.concat("text", F.lit(" planted.person@example.org"))), tables).collect()
    assert len(masked) == prose.count()
    assert all(r["text"].endswith(" <email>") and r["n_chars"] == len(r["text"]) for r in masked)
