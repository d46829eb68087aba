import random
import zlib
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from matchmart.llm import queries
from matchmart.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import documents, read_input_rows, generate_random_words, text
from tests.support import get_data_dir, collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def test_precision_and_recall_on_held_out_documents(spark):
    labels = dict(read_input_rows("sf0.1", "labels", "doc_id", "toxic"))
    scored_rows = collect_rows(queries.toxicity_scores(spark, get_data_dir("sf0.1")))
    assert len(scored_rows) == len(read_input_rows("sf0.1", "documents", "doc_id"))
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    false_negatives = outcomes.count((1, 0))
    false_positives = outcomes.count((0, 1))
    assert true_positives / (true_positives + false_negatives) >= 0.9
    assert true_positives / (true_positives + false_positives) >= 0.98


def test_factors_learn_interactions_that_linear_weights_cannot(spark):
    # Synthetic XOR data: each remark is toxic for only one of the two subjects, so no single word predicts the label.
    rng = random.Random(0)
    filler = generate_random_words("filler", 40)
    rows = []
    labels = []
    for doc_id in range(2400):
        remark = rng.choice(["rotten", "vermin"])
        subject = rng.choice(["martians", "rats"])
        rows.append(
            (doc_id, text(rng.sample([remark, subject, *rng.sample(filler, 6)], 8)))
        )
        labels.append((doc_id, int((remark == "vermin") == (subject == "martians"))))
    docs_df = documents(spark, rows)
    model = fit_toxicity(docs_df, spark.createDataFrame(labels[:2000], LABELS_SCHEMA))

    def compute_accuracy(candidate_model) -> float:
        scores = dict(
            collect_rows(
                score_toxicity(
                    docs_df.filter(F.col("doc_id") >= 2000), candidate_model
                ),
                "doc_id",
                "score",
            )
        )
        return np.mean(
            [(scores[doc_id] >= 0.7) == toxic for doc_id, toxic in labels[2000:]]
        )

    assert compute_accuracy(model) >= 0.97
    assert compute_accuracy(replace(model, factors=0 * model.factors)) <= 0.8


def test_training_avoids_collecting_full_sample_at_once_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    # Synthetic texts with arbitrary labels.
    rows = [(doc_id, text(generate_random_words(doc_id, 300))) for doc_id in range(200)]
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id, _ in rows], LABELS_SCHEMA
    )
    arrow_tables = []
    original_to_arrow = type(docs_df).toArrow

    def collect_and_record(df):
        arrow_tables.append(original_to_arrow(df))
        return arrow_tables[-1]

    monkeypatch.setattr(type(docs_df), "toArrow", collect_and_record)
    single_partition_model, multi_partition_model = (
        fit_toxicity(
            docs_df.repartition(num_partitions), labels_df, TrainingConfig(steps=5)
        )
        for num_partitions in (1, 5)
    )
    assert (
        max(table.nbytes for table in arrow_tables)
        < sum(len(content) for _, content in rows) / 4
    )
    assert single_partition_model.weights.any() and np.array_equal(
        single_partition_model.weights, multi_partition_model.weights
    )


def test_learns_neutral_term_interactions_despite_many_higher_frequency_terms(spark):
    # Synthetic sentences where no single word predicts the label, plus filler texts whose 300 words are all more frequent.
    rng = random.Random(0)
    filler = [f"{number:03}" for number in range(300)]
    rows = []
    labels = []
    for doc_id in range(1600):
        remark = ["rotten", "vermin"][doc_id % 2]
        subject = ["martians", "rats"][doc_id // 2 % 2]
        rows.append((doc_id, text([remark, subject], rng.sample(filler, 6))))
        labels.append((doc_id, int((remark == "vermin") == (subject == "martians"))))
    for doc_id in range(1600, 2600):
        rows.append((doc_id, text(rng.sample(filler, 280))))
        labels.append((doc_id, doc_id % 2))
    model = fit_toxicity(
        documents(spark, rows), spark.createDataFrame(labels[400:], LABELS_SCHEMA)
    )
    scores = dict(
        collect_rows(
            score_toxicity(documents(spark, rows[:400]), model), "doc_id", "score"
        )
    )
    assert (
        np.mean([(scores[doc_id] >= 0.7) == toxic for doc_id, toxic in labels[:400]])
        >= 0.97
    )


def test_trains_on_and_scores_edge_case_rows(spark):
    rows = [
        (
            doc_id,
            text(generate_random_words(doc_id, 30), ["NUMPTY!"] * (doc_id % 4 == 0)),
        )
        for doc_id in range(200)
    ]
    text_with_toxic_suffix = text(
        generate_random_words("long", 400_000), ["numpty"] * 20_000
    )
    edge_case_rows = [
        (200, None),
        (201, ""),
        (202, "?! …"),
        (203, text_with_toxic_suffix),
        (None, "«Numpty»"),
        rows[1],
        rows[1],
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (200, 0),
        (201, None),
        (None, 1),
        (1, 0),
    ]
    model = fit_toxicity(
        documents(spark, rows + edge_case_rows),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        TrainingConfig(steps=200),
    )
    docs_df = documents(spark, edge_case_rows)
    scores = collect_rows(score_toxicity(docs_df, model), "score")
    assert scores[0] == scores[1] and scores[5] == scores[6]
    filtered_df = drop_toxic(docs_df, model, 0.7)
    assert filtered_df.columns == docs_df.columns
    assert collect_rows(filtered_df, "doc_id", "score") == [
        (doc_id, "extra") for doc_id in (200, 201, 202, 1, 1)
    ]


def test_enforces_sample_limits_regardless_of_partitioning(spark):
    docs_df = documents(spark, [(doc_id, f"{doc_id:03}") for doc_id in range(100)])
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(100)], LABELS_SCHEMA
    )
    count_limited_model = fit_toxicity(
        docs_df, labels_df, TrainingConfig(max_documents=10, steps=5)
    )
    byte_limited_model = fit_toxicity(
        docs_df.repartition(3), labels_df, TrainingConfig(max_bytes=32, steps=5)
    )
    assert len(count_limited_model.terms.hashes) == 10
    assert np.array_equal(count_limited_model.weights, byte_limited_model.weights)


def test_empty_training_set_yields_score_of_one_half(spark):
    model = fit_toxicity(documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_rows(
        score_toxicity(documents(spark, [(1, "some text")]), model), "score"
    ) == [(0.5,)]
    assert collect_rows(drop_toxic(documents(spark, []), model, 0.7)) == []
