"""Production settings shared by the corpus pipeline and the single-operator queries."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from cartlake.errors import MissingInputError
from cartlake.llm import language, mixing, sentence_pieces
from cartlake.llm.expressions import word_count
from cartlake.llm.samples import in_fold

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Fraction of all tokens to keep, and each distribution's smoothing exponent (1 leaves it unchanged).
SAMPLE_FRACTION = 0.6
SOURCE_POWER = 0.7
LANGUAGE_POWER = 0.8
TOPIC_POWER = 0.95


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def is_language_holdout() -> Column:
    """Return whether a document is in the 20% holdout set for language identification."""
    return in_fold(5, 0)


def with_language(documents: DataFrame) -> DataFrame:
    """Identify each document's language using dictionaries trained on the corpus's own labels."""
    dictionaries = language.train_dictionaries(documents.filter(~is_language_holdout()))
    return language.identify_language(documents, dictionaries)


def sampling_features() -> dict[str, Column]:
    """Return the text-derived columns required by ``with_mixture_sampling``.

    The sampling key includes the text; otherwise all rows sharing a frequent or null id would be
    kept or dropped together.
    """
    text = col("text")
    return {
        "topic": mixing.keyword_topic(text),
        "n_tokens": word_count(text),
        "key": xxhash64("doc_id", text),
    }


def with_mixture_sampling(
    documents: DataFrame, topic: Column, n_tokens: Column, key: Column
) -> DataFrame:
    """Sample documents to match the production mixture of sources, languages and topics."""
    lang, source = col("lang"), col("source")
    targets = [(topic, TOPIC_POWER), (lang, LANGUAGE_POWER), (source, SOURCE_POWER)]
    return mixing.mix_to_targets(documents, targets, n_tokens, SAMPLE_FRACTION, key=key)


def tokenize(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize documents with a SentencePiece model, using subword sampling."""
    model = sentence_pieces.PieceModel.read(
        model_path or get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    return sentence_pieces.encode(documents, model)
