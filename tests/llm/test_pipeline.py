import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchmart.llm import passages
from tests.llm.corpus import (
    documents,
    read_input_rows,
    generate_random_words,
    find_shared_ngrams,
    text,
)
from tests.support import get_data_dir, collect_rows


def write_input(spark, input_dir, rows: list[tuple], labels: list[tuple]) -> str:
    extra_columns = {
        "n_chars": F.length("text").cast("long"),
        "findings": F.lit(1),
        "removed_spans": F.lit(2),
    }
    documents(spark, rows).withColumns(extra_columns).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    # The toxic term and the secret token are synthetic.
    passage = generate_random_words("passage", 70)
    token = "0123456789abcdef"[::-3] * 2 + "5e1d09c7a3b86f42" * 2
    texts = {
        n: text(generate_random_words(n, 60), ["numpty"] * 2 * (n % 4 == 0))
        for n in range(120)
    }
    texts |= {
        200: text(generate_random_words(200, 3000)),
        201: text(generate_random_words(200, 3000), ["more"]),
        202: texts[1],
        203: None,
        204: "",
    }
    texts |= {
        205: text(generate_random_words(205, 200), passage),
        206: text(passage, generate_random_words(206, 200)),
        207: text(passage),
    }
    texts |= {
        208: f'it was token = "{token}" then',
        None: text(generate_random_words("long", 50_000)),
    }
    labels = [(n, int(n % 4 == 0)) for n in range(100)]
    # Document 2 is duplicated, and both rows remain until the deduplication stage.
    input_dir = write_input(spark, tmp_path, [*texts.items(), (2, texts[2])], labels)
    expected_changes = [
        (range(0, 120, 4), {}),
        ((201, 202, 204), {}),
        ((207,), {206: text([""], generate_random_words(206, 200))}),
        ((), {208: 'it was token = "[SECRET]" then'}),
    ]
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for (name, stage), (dropped_ids, edited_texts) in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        stage(spark, docs_df, input_dir).write.parquet(f"{input_dir}/{name}")
        schema = docs_df.schema
        docs_df = spark.read.parquet(f"{input_dir}/{name}")
        texts = {
            doc_id: content
            for doc_id, content in texts.items()
            if doc_id not in dropped_ids
        } | edited_texts
        rows = collect_rows(docs_df, "doc_id", "text", "n_chars")
        assert docs_df.schema == schema and len(rows) == len(texts) + (
            name == "toxicity"
        ), name
        assert set(rows) == {
            (doc_id, content, None if content is None else len(content))
            for doc_id, content in texts.items()
        }, name
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir)
    word_counts = {
        doc_id: len((content or "").split()) for doc_id, content in texts.items()
    }
    assert (
        dict(collect_rows(packed_df.groupBy("doc_id").sum("n_tokens"))) == word_counts
    )


def test_shingle_pair_count_is_bounded_for_near_duplicate_pages(spark, monkeypatch):
    # Synthetic texts: many near-duplicates of a page, plus excerpts that each combine two distant parts of it.
    page = generate_random_words("page", 120)
    pair_counts = []
    original_with_partners = passages._with_partners
    near_duplicates = {n: text([f"copy{n}"], page) for n in range(260)}
    excerpts = {
        1000 + n: text(page[n : n + 25], [f"and{n}"], page[95 - n : 120 - n])
        for n in range(0, 20, 2)
    }

    def record_pair_count(*args):
        pairs_df = original_with_partners(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(passages, "_with_partners", record_pair_count)
    cleaned_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, (near_duplicates | excerpts).items()), ""
    )
    assert (
        dict(collect_rows(cleaned_df, "doc_id", "text"))
        == near_duplicates | {n: f"copy{n} " for n in near_duplicates if n} | excerpts
    )
    assert 0 < sum(pair_counts) <= 3 * len(excerpts) * len(near_duplicates)


def test_removes_toxic_documents_duplicates_and_secrets_from_sample_corpus(spark):
    output_texts: dict[int, str] = {}
    for doc_id, _, chunk in sorted(
        collect_rows(
            corpus_pipeline.run(spark, get_data_dir("sf0.01")),
            "doc_id",
            "piece",
            "text",
        )
    ):
        output_texts[doc_id] = output_texts.get(doc_id, "") + chunk
    labels = read_input_rows("sf0.01", "labels", "doc_id", "toxic")
    retained_by_label = [
        [doc_id in output_texts for doc_id, toxic in labels if toxic == label]
        for label in (0, 1)
    ]
    assert [sum(flags) / len(flags) for flags in retained_by_label] == pytest.approx(
        [1, 0], abs=0.15
    )
    assert len(set(output_texts.values())) == len(output_texts)
    assert not find_shared_ngrams(output_texts.values(), 50)
    assert not any(
        re.search("[0-9a-f]{40}", content) for content in output_texts.values()
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark, tmp_path):
    # The text is corrupted on purpose.
    corrupt_text = F.concat(F.lit(b"ab\xff\xc3 cd").cast("string"), "text")
    documents(spark, [(0, "")]).withColumn("text", corrupt_text).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path)), "text") == [
        ("ab\ufffd\ufffd cd",)
    ]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    rows = [
        (1, "one text", "web"),
        (2, "one text", "web"),
        (3, "quite another", "books"),
    ]
    input_dir = write_input(spark, tmp_path / "input", rows, [])
    output_dir = str(tmp_path / "output")
    stages = corpus_pipeline.STAGES
    failing_stages = [
        (name, lambda _, df, __: df.select(F.raise_error("stopped").cast("int")))
        for name, _ in stages
    ]

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_to_tables(spark, input_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    packed_df = corpus_pipeline.run_to_tables(spark, input_dir, output_dir)[
        "best_fit_packing"
    ].read()
    assert sorted(collect_rows(packed_df, "doc_id", "text", "source")) == [
        rows[0],
        rows[2],
    ]

    with pytest.raises(ValueError, match="already holds"):
        corpus_pipeline.run_to_tables(spark, get_data_dir("sf0.001"), output_dir)


def test_handles_empty_input(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_input(spark, tmp_path, [], [])))
        == []
    )
