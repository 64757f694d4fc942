"""Language identification by compression.

Every language has a dictionary of raw sample text. A text is compressed with
each of them, and the language whose dictionary makes it smallest wins. Texts
are compressed in short blocks, so that the dictionary counts to the end of a
long text. Case is ignored. A narrow win is marked as not confident.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlewatch.llm.words import as_text

UNDETERMINED = "und"
_BLOCK = 4096
_LEVEL = 6


def sample_dictionaries(
    docs: DataFrame, documents: int = 192, excerpt: int = 1200
) -> dict[str, bytes]:
    """Sample texts of each language in ``docs`` (``doc_id``, ``text``, ``lang``).

    At most ``documents`` texts a language, spread over the table by
    the hash of their id, and ``excerpt`` characters of each, from a place that
    another hash of the id picks, so that a common opening does not fill the
    dictionary: the classifier is fitted on this bounded sample.
    """
    rank = F.xxhash64("doc_id")
    known = docs.where("lang is not null and text is not null").select(
        "lang", F.pmod(rank, F.lit(documents)).alias("slot"), rank.alias("rank"), "doc_id", "text"
    )
    chosen = known.groupBy("lang", "slot").agg(F.min("rank").alias("rank"))
    rows = known.join(F.broadcast(chosen), ["lang", "slot", "rank"], "left_semi")
    texts: dict[str, set[str]] = {}
    places = F.greatest(F.length("text") - excerpt, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id", F.lit("place")), places) + 1).cast("int")
    for lang, text in rows.select("lang", F.substring("text", start, F.lit(excerpt))).collect():
        texts.setdefault(lang, set()).add(text.lower())
    return {lang: "\n".join(sorted(found)).encode() for lang, found in sorted(texts.items())}


def _compressor(content: bytes) -> zstd.ZstdCompressor:
    dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=_LEVEL)
    return zstd.ZstdCompressor(
        level=_LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def compressed_sizes(text: str, compressors: Sequence[zstd.ZstdCompressor]) -> list[int]:
    """Bytes of the whole text in lower case, in blocks, with each compressor."""
    data = text.lower().encode("utf-8", "surrogatepass")
    blocks = [data[k : k + _BLOCK] for k in range(0, len(data), _BLOCK)]
    return [sum(len(c.compress(b)) for b in blocks) for c in compressors]


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.01) -> DataFrame:
    """The language of every row of ``docs``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id,
    lang_pred, score, confident``. The score is the winner's share when every
    byte saved over it counts as a factor of e. ``confident`` is false where the
    best size is not at least ``margin`` smaller than the second. A text
    that is null or has no letter is ``und`` with score 0; so is every text if
    there is no dictionary. Of equal sizes the first language by name wins.
    """
    names = sorted(dictionaries)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [_compressor(dictionaries[n]) for n in names]
        for batch in batches:
            texts = as_text(batch.column("text"))
            readable = pc.match_substring_regex(texts, r"\pL").to_pylist()
            found = []
            for text, has_letter in zip(texts.to_pylist(), readable):
                if not (has_letter and names):
                    found.append((UNDETERMINED, 0.0, False))
                    continue
                sizes = np.array(compressed_sizes(text, compressors), dtype=np.float64)
                best = int(sizes.argmin())
                score = 1 / np.exp(np.maximum(sizes[best] - sizes, -700)).sum()
                others = np.delete(sizes, best)
                wide = not len(others) or others.min() * (1 - margin) >= sizes[best]
                found.append((names[best], float(score), bool(wide)))
            langs, scores, confident = zip(*found) if found else ((), (), ())
            columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(confident, pa.bool_())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "confident"]
            )

    schema = "doc_id long, lang_pred string, score double, confident boolean"
    return docs.select("doc_id", "text").mapInArrow(identify, schema)
