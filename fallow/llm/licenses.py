"""Detect license text in documents by diagonal voting, using only built-in Spark functions.

1. Hash every n-gram of ``k`` words and join it to an index of the templates' n-gram positions.
2. Each match votes for a diagonal: the document position minus the template position. A verbatim copy puts all
   its votes on one diagonal, and an inserted or deleted word shifts the remaining votes to an adjacent one.
3. Merge nearby diagonals into one span.
4. Verify the span against the template by word-level edit distance, so hash collisions cannot cause false matches.

Each vote includes a few words of trailing context, from which the span is reconstructed. Full texts are therefore
read once and never shuffled, and every group is limited to one document.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallow.functions.text import ascii_lower, null_to_empty
from fallow.llm.license_templates import STANDARD_TEMPLATES, Template
from fallow.operators.keyed import lookup

# A word is a run of ASCII alphanumeric or non-ASCII characters. Separators are listed individually because
# Java's regex engine uses a lookup table for single characters but tests ranges sequentially.
WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# The word count is capped because templates are broadcast and each distinct word is encoded as one character.
MAX_TEMPLATE_WORDS = 50_000
# Maximum number of consecutive words that a match may insert or delete relative to its template.
MAX_DRIFT = 6

_FIRST_LETTER, _FOREIGN_WORD = 0x100, "?"
_DOCUMENT_KEY = ("doc_id", "text_hash")


def _literal_table(spark: SparkSession, rows: list[dict], fields: str) -> DataFrame:
    """Build a small DataFrame as a literal in the query plan, so reading it needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>"))
    )


def _template_table(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> tuple[DataFrame, list[int]]:
    """Return one row per template and the distinct n-gram lengths. A template shorter than ``k`` is one n-gram."""
    tokenized = [
        re.findall(WORD, template.wording.encode().lower().decode())
        for template in templates
    ]
    if (
        not tokenized
        or not all(tokenized)
        or sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need at least one word each, and at most {MAX_TEMPLATE_WORDS} together"
        )
    rows = [
        {
            "template": template_id,
            "label": template.label,
            "wording": words,
            "gram_words": min(k, len(words)),
            "max_edits": int(round(len(words) * (1 - template.min_score), 9)),
            "letters": {word: chr(_FIRST_LETTER + i) for i, word in enumerate(words)},
        }
        for template_id, (template, words) in enumerate(zip(templates, tokenized))
    ]
    fields = "template:int,label:string,wording:array<string>,gram_words:int,max_edits:int,letters:map<string,string>"
    return _literal_table(spark, rows, fields), sorted(
        {row["gram_words"] for row in rows}
    )


def _ngram_hash(words_col: str, position_col: str, length: int) -> Column:
    """Hash ``length`` words starting at ``position_col``, or return null if too few remain."""
    ngram = [F.get(words_col, F.col(position_col) + offset) for offset in range(length)]
    return F.when(F.col(position_col) + length <= F.size(words_col), F.xxhash64(*ngram))


def _match_ngrams(
    texts: DataFrame, templates: DataFrame, ngram_lengths: list[int]
) -> DataFrame:
    """Return one row per match between a document n-gram and a template position."""
    hashes = (
        F.when(F.col("gram_words") == n, _ngram_hash("wording", "place", n))
        for n in ngram_lengths
    )
    template_positions = templates.selectExpr(
        "*", "explode(sequence(0, size(wording) - gram_words)) AS place"
    )
    ngram_index = template_positions.select(
        "template", "max_edits", "place", F.coalesce(*hashes).alias("gram")
    )

    tokenized = texts.select(
        *_DOCUMENT_KEY,
        F.regexp_extract_all(ascii_lower("text"), F.lit(WORD), 0).alias("words"),
    )
    doc_positions = tokenized.selectExpr(
        "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS position"
    )
    doc_hashes = F.array(*(_ngram_hash("words", "position", n) for n in ngram_lengths))
    ngrams = doc_positions.withColumn("gram", F.explode(doc_hashes))
    context = F.slice(
        "words", F.col("position") + 1, 2 * max(ngram_lengths) + 2 * MAX_DRIFT
    )
    return ngrams.join(F.broadcast(ngram_index), "gram").select(
        *_DOCUMENT_KEY,
        "template",
        "max_edits",
        (F.col("position") - F.col("place")).alias("diagonal"),
        F.struct("position", context.alias("context")).alias("vote"),
    )


def _spans(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into spans, with each span's votes sorted by document position."""
    group_keys = [*_DOCUMENT_KEY, "template"]
    diagonals = votes.groupBy(*group_keys, "max_edits", "diagonal").agg(
        F.collect_set("vote").alias("votes")
    )
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    with_span_starts = diagonals.withColumn(
        "opens", gap > F.least("max_edits", F.lit(MAX_DRIFT))
    )
    with_span_ids = with_span_starts.withColumn(
        "span", F.count_if("opens").over(window)
    )
    merged_votes = F.sort_array(F.array_distinct(F.flatten(F.collect_list("votes"))))
    return with_span_ids.groupBy(*group_keys, "span").agg(merged_votes.alias("votes"))


def _reconstruct_passage() -> Column:
    """Concatenate each vote's context up to the next vote. Gaps are padded with nulls, which never match."""

    def slice_context(vote: Column, index: Column) -> Column:
        n_words = F.coalesce(
            F.get("votes", index + 1)["position"] - vote["position"], "gram_words"
        )
        padding = F.array_repeat(
            F.lit(None).cast("string"), n_words - F.size(vote["context"])
        )
        return F.concat(F.slice(vote["context"], 1, n_words), padding)

    return F.flatten(F.transform("votes", slice_context))


def _encode_words_as_chars(words_col: str) -> Column:
    """Encode each word as one character, so that Levenshtein distance counts word edits."""
    chars = F.transform(words_col, lambda word: F.try_element_at("letters", word))
    return F.array_join(chars, "", null_replacement=_FOREIGN_WORD)


def _select_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    content = null_to_empty(text)
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(content).alias("text_hash"),
        content.alias("text"),
    )


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    k: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, text_hash, first_word, template, label, passage, score`` for every template match.

    Word positions are zero-based and matching is ASCII case-insensitive. ``template`` is the index into
    ``templates``, ``passage`` holds the matched words, and ``score`` is 1 minus the word edits per template word.
    Matches may overlap. Null or empty text has no matches, and long text is never truncated. Spans are deduplicated
    across rows with the same id (including null) and text; ``text_hash`` distinguishes different texts that share
    an id. Other columns are ignored.
    """
    template_df, ngram_lengths = _template_table(docs.sparkSession, templates, k)
    spans = _spans(
        _match_ngrams(_select_texts(docs, doc_id, text), template_df, ngram_lengths)
    ).join(F.broadcast(template_df), "template")
    # Prefilter by vote count: one edit invalidates at most ``gram_words`` n-grams.
    candidates = spans.filter(
        "size(votes) > size(wording) - gram_words * (max_edits + 1)"
    )
    edits = F.levenshtein(
        _encode_words_as_chars("passage"), _encode_words_as_chars("wording")
    )
    verified = (
        candidates.withColumn("passage", _reconstruct_passage())
        .withColumn("edits", edits)
        .filter("edits <= max_edits")
    )
    first_word = "CAST(votes[0].position AS long) AS first_word"
    score = "1 - edits / size(wording) AS score"
    return verified.selectExpr(
        *_DOCUMENT_KEY, first_word, "template", "label", "passage", score
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    k: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, n_words, spans`` per row, with spans from :func:`find_license_spans` sorted by position.

    Ties are broken by template order. Duplicate rows are preserved, null or empty text has no words or spans, and
    empty input returns an empty DataFrame.
    """
    span = F.struct("first_word", "template", "label", "passage", "score")
    doc_key = F.struct(*_DOCUMENT_KEY).alias("document")
    spans = find_license_spans(docs, templates, k, doc_id, text)
    spans_by_doc = spans.groupBy(doc_key).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    n_words = F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words")
    scanned = lookup(
        _select_texts(docs, doc_id, text).select(doc_key, n_words),
        spans_by_doc,
        "document",
        "left",
    )
    return scanned.select(
        "document.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )
