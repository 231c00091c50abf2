"""Token counts of whole documents, however long.

Short texts are encoded whole, in batches. A huge one is encoded in
overlapping chunks with offsets, so that no encoder call grows with the text.
Two neighbouring chunks are spliced where both have a token boundary between a
word and the space after it. No token of the vocabulary goes from a character
over into a following space, so no merge ever crosses such a place and the
boundary holds in the encoding of the whole text too. If the overlap has no
such boundary, it is widened. A vocabulary with tokens across that boundary
gives no such proof, and its texts are encoded whole.

Defined results: a null or empty text has no tokens and no bytes; repeated
rows are counted one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
CHUNK_BYTES = 40_000
OVERLAP_BYTES = 500
_SPACE = "▁"  # how the vocabulary writes a space


class ChunkedEncoder:
    """Counts tokens with one SentencePiece model."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = (self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size()))
        # Encoding must leave spaces as they are, and no token may hold a space after another character.
        plain = len(self.pieces.encode("a" + " " * 3 + "b", out_type=str)) > 0 and (
            "".join(self.pieces.encode("a   b", out_type=str)).lstrip(_SPACE) == f"a{_SPACE * 3}b"
        )
        self.splices = plain and not any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in vocabulary)

    def count(self, texts: list[str], chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> list[int]:
        """Number of tokens of each text."""
        long = {i for i, t in enumerate(texts) if len(t) > chunk and self.splices}
        short = self.pieces.encode([t for i, t in enumerate(texts) if i not in long], num_threads=1)
        rest = iter(short)
        return [self.count_long(t, chunk, overlap) if i in long else len(next(rest)) for i, t in enumerate(texts)]

    def _tokens(self, data: bytes, start: int, end: int) -> list[tuple[int, int]]:
        """Offsets in ``data`` of the tokens of ``data[start:end]``."""
        found = self.pieces.encode(data[start:end].decode(), return_type="proto").pieces
        return [(start + p.begin, start + p.end) for p in found]

    def count_long(self, text: str, chunk: int, overlap: int) -> int:
        """Tokens of one text, encoded about ``chunk`` bytes at a time and spliced in the overlaps."""
        data = text.encode()
        start, end, spliced, total = 0, _character(data, chunk), 0, 0
        tokens = self._tokens(data, start, end)
        while end < len(data):
            wide, cut = overlap, None
            while cut is None:
                begin = _character(data, max(start, end - wide))
                stop = _character(data, begin + max(chunk, 2 * wide))
                following = self._tokens(data, begin, stop)
                common = {e for _, e in tokens} & {b for b, _ in following}
                cut = min((p for p in common if max(begin, spliced) < p < end and _after_word(data, p)), default=None)
                if cut is None and begin == start and stop == len(data):  # no boundary up to the text's end
                    return total + sum(b >= spliced for b, _ in following)
                wide *= 2
            total += sum(spliced <= b and e <= cut for b, e in tokens)
            start, end, spliced, tokens = begin, stop, cut, following
        return total + sum(b >= spliced for b, _ in tokens)


def _character(data: bytes, at: int) -> int:
    """The start of the character that byte ``at`` belongs to, or the end of the data."""
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return min(at, len(data))


def _after_word(data: bytes, at: int) -> bool:
    """Whether a space begins at ``at``, right after some other character."""
    return data[at] == 32 and data[at - 1] != 32 and data[max(0, at - 3) : at] != _SPACE.encode()


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> ChunkedEncoder:
    return ChunkedEncoder(model)


def token_count(text: Column, model_path: str) -> Column:
    """Number of tokens of a text column by the SentencePiece model at ``model_path``."""
    with open(model_path, "rb") as fh:
        model = fh.read()

    @arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_encoder(model).count([t or "" for t in texts.to_pylist()]), pa.int64())

    return count(text)


def count_tokens(
    docs: DataFrame, model_path: str, token_limit: int = TOKEN_LIMIT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its bytes, tokens, and whether it exceeds ``token_limit``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        token_count(text, model_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > token_limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; the models' folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, MODEL_FILE))
