"""Language identification by compression.

A text in some language compresses best with a dictionary of that language.
Each language gets a raw-content zstandard dictionary from labelled sample
texts; a text is encoded with every dictionary, and the language with the
fewest bytes wins.  Long texts are encoded in chunks, since a long text soon
becomes its own dictionary.  Only letters count: case, digits, punctuation and
markup are folded away first.  Where the runner-up needs hardly more bytes, the
answer is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.words import fields, text_slices
from shelfwise.sources.tables import table_path

SAMPLE_DOCUMENTS = 200        # labelled texts per language that a dictionary is made of, at most
SAMPLE_CHARS = 2_000          # characters of each of them, from places spread over the text
PLACES = 4
DICTIONARY_BYTES = 100_000
CHUNK_CHARS = 4_000
NARROW = 0.01                 # lead over the runner-up, as a share of its bytes, below which a text is rejected

UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")
# Short matches matter more here than speed: most texts are a few sentences.
_SEARCH = zstandard.ZstdCompressionParameters(
    window_log=17, hash_log=17, chain_log=17, search_log=1, min_match=4, strategy=zstandard.STRATEGY_DFAST,
    write_content_size=False, write_checksum=False, write_dict_id=False)


def _spread_over(text: str) -> F.Column:
    """A text of at most ``SAMPLE_CHARS`` characters, or as many from places
    spread over a longer one."""
    size = SAMPLE_CHARS // PLACES
    step = (F.length(text) - size) / (PLACES - 1)
    places = [F.substring(F.col(text), F.floor(step * k).cast("int") + 1, F.lit(size)) for k in range(PLACES)]
    return F.when(F.length(text) <= SAMPLE_CHARS, F.col(text)).otherwise(F.concat_ws(" ", *places))


def learn_languages(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> dict[str, bytes]:
    """A dictionary for each language of ``labelled`` (``text``, ``lang``).

    Uses at most ``documents`` texts a language, chosen by a hash of the text,
    and at most ``SAMPLE_CHARS`` characters of each, so what the driver holds
    is bounded by the number of languages.  Rows without a text, a label or a
    letter are left out.
    """
    sample = (labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
              .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("lang", F.xxhash64("text").alias("chosen"), _spread_over("text").alias("text")))
    first = Window.partitionBy("lang").orderBy("chosen", "text")
    sample = sample.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= documents)
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "n").collect():
        texts.setdefault(row.lang, []).append(row.text)
    return {lang: _cut_dictionary(parts) for lang, parts in texts.items()}


def _letters(text: str) -> str:
    """Lower-case words of letters with single spaces between them; empty for
    texts of number signs like fractions, which count as word characters."""
    words = _NO_LETTERS.sub(" ", text.lower()).strip()
    return words if any(map(str.isalpha, words)) else ""


def _cut_dictionary(parts: list[str]) -> bytes:
    """An even share of each text, so that one long text doesn't fill it."""
    share = max(DICTIONARY_BYTES // max(len(parts), 1), 500) // PLACES

    def cut(data: bytes) -> bytes:
        step = max(len(data) - share, 0) // (PLACES - 1)
        return data if len(data) <= PLACES * share else b"".join(data[k * step:k * step + share] for k in range(PLACES))

    return b" ".join(cut(_letters(p).encode()) for p in parts)[:DICTIONARY_BYTES]


class LanguageModel:
    """Compressors with one dictionary per language."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self._coders = {}
        for lang, content in sorted(dictionaries.items()):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=_SEARCH)
            self._coders[lang] = zstandard.ZstdCompressor(dict_data=known, compression_params=_SEARCH)

    def sizes(self, text: str) -> dict[str, int]:
        """Compressed bytes of folded text under each language's dictionary."""
        parts = [text[i: i + CHUNK_CHARS].encode() for i in range(0, len(text), CHUNK_CHARS)]
        return {lang: sum([len(c.compress(p)) for p in parts]) for lang, c in self._coders.items()}

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the lead was too narrow."""
        letters = _letters(text or "")
        if not letters or not self._coders:
            return UNKNOWN, 0.0, True
        ranked = sorted((size, lang) for lang, size in self.sizes(letters).items())
        if len(ranked) == 1:
            return ranked[0][1], 1.0, False
        lead = 1 - ranked[0][0] / ranked[1][0]
        # One at a lead of a fifth of the bytes; texts in one language mostly have more.
        return ranked[0][1], min(1.0, 5 * lead), lead < NARROW


def _predictions(dictionaries: dict[str, bytes], row_schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(dictionaries)
        for batch in (s for b in batches for s in text_slices(b)):
            said = [model.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(c, f.type) for c, f in zip(zip(*said), list(row_schema)[1:]))],
                schema=pa.schema([batch.schema.field("row"), *list(row_schema)[1:]]))

    return run


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Predict the language of whole texts from the text alone.

    Returns every column of ``docs`` in a struct ``row``, with ``lang_pred``
    (a learned language, or ``und`` for a text that is null or has no letter),
    ``score`` (0 to 1, from the lead over the runner-up) and ``rejected``
    (``und``, or a lead below one in a hundred bytes).  Ties go to the language
    that comes first by name.  Repeated rows get equal answers, an empty table
    gives an empty result, and without any dictionary all answers are ``und``.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("text").cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_predictions(dictionaries, fields("row:long lang_pred:string score:double rejected:boolean")),
                           f"row {kind}, lang_pred string, score double, rejected boolean")


def held_out(doc_id: str, parts: int) -> F.Column:
    """Whether a document belongs to the part that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    dictionaries = learn_languages(docs.filter(~held_out("doc_id", 4)))
    return identify_languages(docs.select("doc_id", "text"), dictionaries).select(
        "row.doc_id", held_out("row.doc_id", 4).alias("held_out"), "lang_pred", "score", "rejected")
