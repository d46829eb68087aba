"""Build packed training sequences from raw documents: filter toxic content, deduplicate and redact credentials.

Each stage takes a session, the previous stage's output and the input directory. All stages but the last preserve the
input columns, regardless of their names, and update `n_chars` when the text changes. Rows with nulls pass through,
null and empty texts are treated as duplicates of each other, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.packing import pack_documents
from matchmart.llm.passages import remove_repeated_passages
from matchmart.llm.queries import (
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    secret_forest,
    toxicity_model,
)
from matchmart.llm.secrets import scan_secrets
from matchmart.llm.simhash import drop_near_duplicates
from matchmart.llm.tables import read_table
from matchmart.llm.toxicity import drop_toxic
from matchmart.session import build_session, default_setting
from matchmart.storage.files import Folder
from matchmart.storage.scratch import (
    SHUFFLE_CLEANUP_ENABLED,
    discard,
    materialize,
    scratch_scope,
)
from matchmart.storage.warehouse import Table


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest ID in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that become blank as a result."""
    deduped = remove_repeated_passages(_with_row_struct(docs, "doc_id", "text"))
    return _restore_rows_with_text(
        deduped.filter((F.size("removed_spans") == 0) | F.col("text").rlike(r"\S"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker without dropping any documents."""
    return _restore_rows_with_text(
        scan_secrets(_with_row_struct(docs, "text", "source"), secret_forest(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return pack_documents(docs, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        with scratch_scope() as scope:
            docs = scope.keep(materialize(stage(spark, docs, sf_dir)))
        discard(*previous_outputs)
        previous_outputs = [docs]
    return docs


def run_to_tables(spark: SparkSession, sf_dir: str, output: str) -> dict[str, Table]:
    """Like `run`, but write each stage's result to a table under `output` and return the tables by stage name.

    A table exists only once it is fully written, so an interrupted run resumes after its last completed stage. Each
    output directory is tied to one input directory, whose tables must not change between runs.
    """
    output_dir = Folder(spark, Folder(spark, output).absolute_path())
    input_path = Folder(spark, sf_dir).absolute_path()
    docs = read_table(spark, sf_dir, "documents")
    tables = {name: Table(output_dir / name, name) for name, _ in STAGES}
    if not output_dir.holds("input.txt"):
        output_dir.write_new("input.txt", input_path)
    if (recorded_input_path := output_dir.read_text("input.txt")) != input_path:
        raise ValueError(f"{output} already holds results for {recorded_input_path}")
    for name, stage in STAGES:
        if not tables[name].exists():
            with scratch_scope(), default_setting(
                spark, SHUFFLE_CLEANUP_ENABLED, "true"
            ):
                tables[name].overwrite(stage(spark, docs, sf_dir))
        docs = tables[name].read()
    return tables


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' results; name it again to resume",
    )
    args = parser.parse_args()
    with build_session() as spark:
        for name, table in run_to_tables(spark, args.data, args.output).items():
            print(name, table.read().count(), *table.paths(), sep="\t")


def _with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a `row` struct of all input columns, so operator output cannot overwrite the originals."""
    return docs.select(*columns, F.struct("*").alias("row"))


def _restore_rows_with_text(results: DataFrame) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    row_schema = results.schema["row"].dataType
    if "n_chars" in row_schema.names:
        char_count = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("text") != F.col("row.text"), char_count).otherwise(
                row["n_chars"]
            ),
        )
    return results.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
