"""Five-stage pipeline that turns raw documents into a tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the tables used to
train the classifiers. All stages but the last return the retained rows of ``docs`` unmodified.

Stages read only ``doc_id`` and ``text``, so other columns may contain nulls and have any name. Null
text is treated as empty, text is never truncated, and empty input produces empty output. Stages
that run Python code set a small Arrow batch size on the session, unless one is already configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.llm import queries
from aislewise.llm.batches import configure_arrow_batch_size
from aislewise.llm.bpe import encode_documents
from aislewise.llm.exact_dedup import drop_exact_duplicates
from aislewise.llm.mixing import fit_mixture
from aislewise.llm.near_dedup import drop_near_duplicates
from aislewise.llm.toxicity import drop_toxic
from aislewise.storage.scratch import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the toxicity classifier chain.

    Classification depends only on the text, so duplicate rows get the same result. Empty texts are
    kept, as are texts whose probability equals the threshold.
    """
    configure_arrow_batch_size(spark)
    return drop_toxic(
        docs, queries.fit_toxicity_chain(spark, sf_dir), queries.REJECTED_CATEGORIES
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID.

    Empty texts form one group, null IDs rank last, and identical rows are kept once.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest ID.

    Texts without words never match and are kept. Null IDs rank last, and identical rows are
    kept once.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to the target domain mix, preserving the total word count.

    Sampling rates are rounded using a hash of ID and text, so identical rows get the same number of
    copies in every run. Empty texts contribute no words but are sampled like any other.
    """
    configure_arrow_batch_size(spark)
    classifier = queries.train_domain_classifier(spark, sf_dir)
    return fit_mixture(docs, classifier, queries.DOMAIN_WEIGHTS).resample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and a checksum of the decoded text per row.

    Empty texts produce no tokens. Duplicate rows and rows with null IDs are encoded normally.
    """
    configure_arrow_batch_size(spark)
    encoded_df = encode_documents(docs, queries.load_corpus_tokenizer(), decode=True)
    return encoded_df.selectExpr(
        "* EXCEPT (decoded)", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_domains),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    Stage outputs remain in the session's checkpoint directory until the application ends. A stage's
    temporary files are deleted as soon as it completes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = str(create_scratch_folder(spark, name))
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output_path, mode="append")
        docs = spark.read.parquet(output_path)
    return docs
