"""Finding license notices with an exact set-similarity join, in built-in functions only.

Texts are cut into overlapping blocks of *tokens*, which are pairs of neighbouring words. A block
matches a template if it holds a given share of the template's distinct tokens, so a notice is found
however it is wrapped, commented out or lightly reworded, but not where its words merely lie about.
The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008): with
tokens ordered from rare to frequent, a match must share one of its first few, and filters on length
and position discard most of the pairs that do.
"""

import math
import re
import string
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from pageledger.functions.binding import let
from pageledger.llm.columns import sanitize_text
from pageledger.llm.license_notices import PHRASES, TEMPLATES
from pageledger.scratch import stage

# After A-Z are lowered, a word is a run of ASCII digits and letters and of anything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_WORDS = 100_000

LabeledTexts = Sequence[tuple[str, str]]
_LabeledTokens = list[tuple[str, list[str]]]


def scan_licenses(
    docs: DataFrame,
    templates: LabeledTexts = TEMPLATES,
    phrases: LabeledTexts = PHRASES,
    min_containment: float = 0.9,
    token_words: int = 2,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, and three sorted lists of findings.

    ``mentions`` has the ``start`` (in words, from 0) and ``label`` of every place where the words
    of a phrase stand together. ``matches`` has the ``start``, ``label``, ``template`` (its index)
    and ``containment`` of every block that holds at least ``min_containment`` of a template. Blocks
    overlap by the length of the longest template, so no notice is lost at a block's edge.
    ``labels`` has the labels of both once each, less that of a match which another in the same
    place narrows down: the notice of ``cc-by-nc`` holds that of ``cc-by``, but grants less.

    A null or empty text has no words and no findings. Texts of any length are read whole, and only
    once. Repeated rows and null ids are each returned, columns besides ``doc_id`` and ``text`` are
    ignored, and no rows give no rows.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    templates = _shingle_templates(_split_words(templates), token_words)
    phrases = _split_words(phrases)
    lowered = translate(sanitize_text(), string.ascii_uppercase, string.ascii_lowercase)
    split = docs.select(
        "doc_id", regexp_extract_all(lowered, lit(WORD_PATTERN), 0).alias("words")
    )
    scanned = stage(
        split.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            _find_mentions(col("words"), phrases).alias("mentions"),
            _build_token_blocks(col("words"), templates, token_words).alias("blocks"),
        )
    )
    blocks = scanned.select("row", inline("blocks"))
    match = struct("start", "label", "template", "containment")
    matches = (
        _join_templates(blocks, templates, Fraction(str(min_containment)))
        .groupBy("row")
        .agg(sort_array(collect_list(match)).alias("matches"))
    )
    found = scanned.join(matches, "row", "left").select(
        "doc_id", "n_words", "mentions", coalesce("matches", array()).alias("matches")
    )
    labels = array_union(
        "mentions.label", _most_specific_labels(col("matches"), _stride(templates))
    )
    return found.withColumn("labels", sort_array(labels))


def _most_specific_labels(matches: Column, stride: int) -> Column:
    """The labels of the matches that no match in the same or an overlapping block narrows down."""

    def at(start: Column, label: Column) -> Column:
        return concat_ws(" ", start, label)

    def overruled(match: Column) -> Column:
        broader = regexp_extract(match.label, "^(.*)-", 1)
        return array(
            *(at(match.start + step, broader) for step in (-stride, 0, stride))
        )

    placed = transform(matches, lambda match: at(match.start, match.label))
    standing = array_except(placed, flatten(transform(matches, overruled)))
    return transform(standing, lambda entry: regexp_replace(entry, r"^\d+ ", ""))


def _stride(templates: _LabeledTokens) -> int:
    return max(len(template) for _, template in templates)


def _shingle_templates(templates: _LabeledTokens, width: int) -> _LabeledTokens:
    if width < 1 or any(len(words) < width for _, words in templates):
        raise ValueError(
            "a token must have a word, and each template as many as a token"
        )
    return [
        (label, [" ".join(words[n : n + width]) for n in range(len(words) - width + 1)])
        for label, words in templates
    ]


def _split_words(wording: LabeledTexts) -> _LabeledTokens:
    split = [
        (label, re.findall(WORD_PATTERN, text.encode().lower().decode()))
        for label, text in wording
    ]
    if not split or not all(words for _, words in split):
        raise ValueError(
            "there must be templates and phrases, and each must have a word"
        )
    if sum(len(words) for _, words in split) > MAX_TEMPLATE_WORDS:
        raise ValueError("there is too much wording to be sent to every task")
    return split


def _find_mentions(words: Column, phrases: _LabeledTokens) -> Column:
    def places(label: str, phrase: list[str]) -> Column:
        starts = F.filter(
            sequence(lit(0), size(words) - 1),
            lambda start: F.slice(words, start + 1, len(phrase)) == lit(phrase),
        )
        named = lit(label).alias("label")
        found = transform(starts, lambda start: struct(start.alias("start"), named))
        return when(array_contains(words, phrase[-1]), found).otherwise(array())

    return sort_array(concat(*(places(label, phrase) for label, phrase in phrases)))


def _build_token_blocks(words: Column, templates: _LabeledTokens, width: int) -> Column:
    """Each block's ``start`` and distinct ``tokens``: only those of templates can be shared."""
    vocabulary = sorted({token for _, template in templates for token in template})
    first_words = sorted({token.split(" ")[0] for token in vocabulary})
    stride = _stride(templates)

    def token(word: Column, place: Column) -> Column:
        return when(
            word.isin(first_words), array_join(F.slice(words, place + 1, width), " ")
        )

    def cut(tokens: Column) -> Column:
        def block(start: Column) -> Column:
            known = F.filter(
                F.slice(tokens, start + 1, 2 * stride), lambda t: t.isin(vocabulary)
            )
            return struct(start.alias("start"), array_distinct(known).alias("tokens"))

        last_start = greatest(size(tokens) - stride - 1, lit(0))
        return transform(sequence(lit(0), last_start, lit(stride)), block)

    return let(transform(words, token), cut)


def _join_templates(
    blocks: DataFrame, templates: _LabeledTokens, share: Fraction
) -> DataFrame:
    """Each pair of a block and a template that it holds ``share`` of, exactly once."""
    counts = dict(
        blocks.select(explode("tokens").alias("t")).groupBy("t").count().collect()
    )
    vocabulary = {word for _, template in templates for word in template}
    rare_first = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    rank = {word: place for place, word in enumerate(rare_first)}

    entries = []
    prefix_tokens = set()
    least_needed = math.inf
    for number, (label, words) in enumerate(templates):
        wanted = sorted(set(words), key=rank.get)
        needed = math.ceil(share * len(wanted))
        prefix_tokens.update(wanted[: len(wanted) - needed + 1])
        least_needed = min(least_needed, needed)
        fields = {
            "template": number,
            "label": label,
            "wanted": wanted,
            "needed": needed,
        }
        entries.append(
            struct(*(lit(value).alias(name) for name, value in fields.items()))
        )

    index = blocks.sparkSession.range(1).select(inline(array(*entries)))
    index = index.select(
        "*", _prefix_tokens("wanted", col("needed")).alias("wanted_at", "token")
    )
    probes = (
        blocks.filter(size("tokens") >= least_needed)
        .filter(exists("tokens", lambda token: token.isin(sorted(prefix_tokens))))
        .withColumn("tokens", array_intersect(lit(rare_first), "tokens"))
        .select(
            "*", _prefix_tokens("tokens", lit(least_needed)).alias("found_at", "token")
        )
    )
    long_enough = size("tokens") >= col("needed")
    rest = least(size("tokens") - col("found_at"), size("wanted") - col("wanted_at"))
    shared = array_intersect("wanted", "tokens")
    return (
        probes.join(broadcast(index), "token")
        .filter(long_enough & (rest >= col("needed")))
        .filter((size(shared) >= col("needed")) & (get(shared, 0) == col("token")))
        .withColumn("containment", size(shared) / size("wanted"))
    )


def _prefix_tokens(tokens: str, needed: Column) -> Column:
    """The positions and tokens, one of which any ``needed`` of the ordered ``tokens`` include."""
    return posexplode(F.slice(tokens, 1, size(tokens) - needed + 1))
