"""TF-IDF weights in long format. ``terms`` is always an array expression of a document's terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.text import count_terms, inverse_document_frequency
from affinity.operators.joins import LookupTable, estimate_total_bytes
from affinity.runtime import materialize_with_metrics


def compute_document_frequencies(
    documents: DataFrame, terms: Column
) -> tuple[LookupTable, int]:
    """Return a lookup of document frequency ``df`` by ``term``, and the total document count."""
    # Add a null sentinel term to every document, so its frequency is the total document count.
    terms_with_sentinel = F.array_union(terms, F.array(F.lit(None)))
    doc_terms = documents.select(F.explode(terms_with_sentinel).alias("term"))
    doc_freqs = doc_terms.groupBy("term").agg(F.count("*").alias("df"))
    doc_freqs, (n_documents, n_bytes) = materialize_with_metrics(
        doc_freqs, n_documents=F.max("df"), n_bytes=estimate_total_bytes(doc_freqs)
    )
    return LookupTable(doc_freqs.dropna(), "term", n_bytes=n_bytes), n_documents


def compute_tfidf(
    documents: DataFrame, terms: Column, *passthrough_cols: str
) -> DataFrame:
    """Return one row per document and distinct ``term``, with ``tf``, ``df`` and ``tfidf``.

    Only the per-term counts are shuffled; the documents are not shuffled unless the
    vocabulary is too large to broadcast.
    """
    doc_freqs, n_documents = compute_document_frequencies(documents, terms)
    term_stats = doc_freqs.attach(
        documents.select(*passthrough_cols, F.inline(count_terms(terms)))
    )
    tfidf = F.col("tf") * inverse_document_frequency(F.col("df"), n_documents)
    return term_stats.select(
        *passthrough_cols,
        "term",
        F.col("tf").cast("bigint"),
        "df",
        tfidf.alias("tfidf")
    )
