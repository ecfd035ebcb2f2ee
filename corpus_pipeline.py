"""Build packed training sequences from raw documents.

The pipeline filters out toxic documents, drops those with no identifiable language, and removes
near-duplicates. The remaining documents are tokenized and packed. Each stage is fitted on, and
applied to, the full output of the previous stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from reviewtone.llm import bpe, packing
from reviewtone.llm.jaccard_join import JaccardJoin
from reviewtone.llm.language import LanguageTrainer
from reviewtone.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_FILE
from reviewtone.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from reviewtone.runtime import store, work_area
from reviewtone.session import build_session
from reviewtone.sources import storage
from reviewtone.sources.tables import read_table, read_text_table, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the ``labels`` table and keep documents below the threshold."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.assess()["score"] < TOXICITY_THRESHOLD)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no identifiable language, including null text or text without letters."""
    return docs.filter(~LanguageTrainer().fit(docs).identify()["rejected"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return JaccardJoin(words=5, percent=80).keep_one_per_component(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs and positions in 2048-token sequences."""
    return packing.pack(docs, bpe.load_tokenizer(TOKENIZER_FILE), END_OF_DOCUMENT_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each stage's output as Parquet."""
    docs = read_text_table(spark, sf_dir, "documents")
    *filters, (last_name, last_stage) = STAGES
    with work_area(spark, "corpus") as staging:
        for name, stage in filters:
            docs = staging.store(stage(spark, docs, sf_dir), name)
        return store(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline on a data directory and write ``sequences``. Fail if that table exists."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="a folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder to write the sequences into"
    )
    args = parser.parse_args()
    spark = build_session()
    path = table_path(args.output, "sequences")
    if storage.exists(spark, path):
        parser.error(f"{path} exists already")
    packing.assemble_sequences(run(spark, args.data)).write.parquet(path)


if __name__ == "__main__":
    main()
