"""From raw documents to packed training sequences.

The pipeline filters toxic documents, removes exact and near duplicates, and packs the rest. Each
stage takes the session, the previous stage's output and the input table directory. All stages
except the last preserve the input schema.

Null text is treated as empty throughout, so at most one document without words reaches packing.
Duplicate rows are deduplicated, a null id is handled like any other id, and empty input produces
no chunks.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shiplag import get_spark
from shiplag.llm import queries
from shiplag.llm.exact_dedup import drop_exact_duplicates
from shiplag.llm.packing import SequenceCapacity, pack_chunks
from shiplag.llm.simhash import drop_near_duplicates
from shiplag.llm.toxicity import drop_toxic
from shiplag.sources.storage import fingerprint, releasing_intermediates, table_path
from shiplag.sources.versions import open_draft_version


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    queries.apply_text_conf(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near duplicates."""
    queries.apply_text_conf(spark)
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return each chunk's ids and position in a training sequence."""
    queries.apply_text_conf(spark)
    return pack_chunks(
        queries.chunk_with_checksums(docs), SequenceCapacity(queries.SEQUENCE_TOKENS)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, publish their outputs and return the last.

    Outputs are written to ``output_dir``, or to a scratch directory by default. An interrupted
    run reuses its completed stages unless the input files have changed. A stage's intermediate
    data is deleted as soon as its output is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    fingerprints = (
        fingerprint(spark, table_path(sf_dir, name)) for name in ("documents", "labels")
    )
    draft = open_draft_version(spark, output_dir, run_id="-".join(fingerprints))
    for name, stage in STAGES:
        with releasing_intermediates():
            docs = draft.write_once(name, partial(stage, spark, docs, sf_dir))
    draft.publish()
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder to publish the stages' results in")
    args = parser.parse_args()
    run(get_spark("corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
