"""Detect credentials in text using regex patterns and a randomness model, implemented entirely in Spark SQL.

Two character-level Markov chains are trained on labelled strings, one on random strings and one on ordinary
identifiers. Each long token is scored by the mean log-likelihood ratio of its bigrams under the two chains.
"""

import json
import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.frames import bounded_sample, let, text_or_empty

# Patterns for credential assignments, access key IDs, long hexadecimal strings and generic long tokens.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_PATTERN = "[0-9a-f]{32,}"
TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
MIN_ASSIGNED_CHARS = 8

# Tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

# Common words in source code identifiers.
CODE_WORDS = """abstract access account action adapter add address array async auth backup base batch buffer build cache
callback channel check class client close column command config connection content context controller count create
current data database default delete directory document download element enable entry error event exception export
factory field file filter find format function get group handler header http image index init input instance internal
item job json key length library list listener load local log manager map max message method model module name network
node number object option output package parse path policy process project property provider query queue read record
remove request resource response result row schema search server service session set size source start state status
storage stream string system table task test thread time token type update user util value version view window worker
write""".split()

_ALPHABET = string.ascii_letters + string.digits + "+/_-="
# State 0 represents any character outside the alphabet.
_NUM_STATES = len(_ALPHABET) + 1
# Weight of the uniform distribution mixed into each chain, which bounds the effect of a single rare bigram.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random strings versus ordinary identifiers, one per character bigram."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per bigram: positive if likely random, null if there are no bigrams."""
        lookup_table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        total = F.aggregate(
            _bigram_ids(token),
            F.lit(0.0),
            lambda acc, bigram_id: acc + lookup_table[bigram_id],
        )
        return F.when(F.length(token) > 1, total / (F.length(token) - 1))


def train_randomness(samples: DataFrame) -> RandomnessModel:
    """Train a model from ``token`` bigram counts grouped by the ``is_random`` label. Rows with a null are ignored.

    If either class has no samples, all log ratios are zero and no token is classified as random.
    """
    bigrams = samples.filter("is_random IS NOT NULL").select(
        "is_random", F.explode(_bigram_ids(F.col("token"))).alias("step")
    )
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for is_random, bigram_id, count in (
        bigrams.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][bigram_id] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * _NUM_STATES**2)
    probabilities = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(
            round(math.log(p_random / p_ordinary), 4)
            for p_random, p_ordinary in probabilities
        )
    )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 2000, seeds_per_document: int = 8
) -> DataFrame:
    """Generate synthetic training data for a corpus without labelled secrets, from up to ``max_documents`` documents.

    Negative examples are corpus and code words joined in common identifier styles, plus numbers and filler strings.
    Positive (random) examples are digests in common key encodings.
    """
    sampled_docs = bounded_sample(
        docs.select("doc_id", "text"), F.xxhash64("doc_id"), max_documents
    )
    vocabulary = sampled_docs.select(
        F.xxhash64("text").alias("text_hash"),
        F.regexp_extract_all(
            F.lower(text_or_empty()), F.lit(r"(?<!\S)[a-z]{2,16}(?![^\s.,])"), 0
        ).alias("words"),
    )
    seeded = vocabulary.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(seeds_per_document))).alias("number")
    )
    seed = F.xxhash64("text_hash", "number")

    def sample_word(words: Column, salt: int) -> Column:
        return F.get(
            words,
            F.pmod(F.hash(seed, F.lit(salt)), F.greatest(F.size(words), F.lit(1))),
        )

    code_words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    sampled_words = (
        sample_word(words, salt)
        for salt, words in enumerate([code_words, F.col("words")] * 2)
    )
    phrases = seeded.select(
        F.concat_ws(" ", *sampled_words).alias("phrase"),
        seed.cast("string").alias("seed"),
    )
    examples = [
        F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))
        for is_random, tokens in (
            (False, _generate_identifiers(F.col("phrase"), F.col("seed"))),
            (True, _keys(F.col("seed"))),
        )
        for token in tokens
    ]
    return phrases.select(F.inline(F.array(*examples)))


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_score: float = 0.3
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive).

    * ``assign``: from a name such as ``password`` to the end of its assigned value of 8 or more characters;
    * ``access`` and ``hex``: an access key ID, and 32 or more hexadecimal digits, respectively;
    * ``random``: a token of 20 or more characters scoring above ``min_score``, unless already matched as a regex value.

    Findings of the same kind never overlap, but different kinds may. Null or empty text has no findings.
    """

    def find_spans_by_kind(text: Column) -> Column:
        def append_random_spans(regex_spans: Column) -> Column:
            random_spans = _find_match_spans(
                text, TOKEN_PATTERN, keep=lambda token: model.score(token) > min_score
            )
            return F.array_append(
                regex_spans,
                let(
                    random_spans,
                    lambda spans: _subtract_spans(spans, F.flatten(regex_spans)),
                ),
            )

        assignment_spans = _find_match_spans(
            text,
            ASSIGNMENT_PATTERN,
            group=2,
            keep=lambda value: F.length(value) >= MIN_ASSIGNED_CHARS,
        )
        return let(
            F.array(
                assignment_spans,
                _find_match_spans(text, ACCESS_KEY_PATTERN),
                _find_match_spans(text, HEX_PATTERN),
            ),
            append_random_spans,
        )

    def add_kind_rank(spans: Column, rank: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"),
                rank.alias("rank"),
                span["end"].alias("end"),
            ),
        )

    def to_finding(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    sorted_spans = F.sort_array(
        F.flatten(F.transform(let(text_or_empty(), find_spans_by_kind), add_kind_rank))
    )
    return docs.withColumn("secrets", F.transform(sorted_spans, to_finding))


def _bigram_ids(token: Column) -> Column:
    """Encode each character bigram as an integer ID."""

    def encode_bigrams(states: Column) -> Column:
        from_states = F.slice(states, 1, F.size(states) - 1)
        return F.transform(
            from_states, lambda state, i: state * _NUM_STATES + states[i + 1]
        )

    return let(
        F.transform(
            F.split(token, ""), lambda character: F.instr(F.lit(_ALPHABET), character)
        ),
        encode_bigrams,
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    probabilities = []
    for state in range(_NUM_STATES):
        row = [
            counts[state * _NUM_STATES + next_state] + 0.01
            for next_state in range(_NUM_STATES)
        ]
        probabilities += [
            (1 - _SMOOTHING) * count / sum(row) + _SMOOTHING / _NUM_STATES
            for count in row
        ]
    return probabilities


def _generate_identifiers(phrase: Column, digits: Column) -> list[Column]:
    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    numbered = F.concat_ws(
        " ", F.substring(digits, -4, 4), phrase, F.substring(digits, -6, 2)
    )
    lowercase = [join_words(phrase, separator) for separator in ("", "_", "-", "/")]
    capitalized = [
        join_words(F.initcap(phrase), ""),
        join_words(F.initcap(phrase), "-"),
        join_words(F.upper(phrase), "_"),
    ]
    filler = F.repeat(
        F.substr(
            F.lit(_ALPHABET),
            F.pmod(F.hash(digits), F.lit(len(_ALPHABET))) + 1,
            F.lit(1),
        ),
        8,
    )
    dividers = [F.lit("-" * 4), F.lit("_" * 4)]
    return [
        *lowercase,
        *capitalized,
        join_words(numbered, "-"),
        join_words(numbered, "_"),
        digits,
        filler,
        *dividers,
    ]


def _keys(seed: Column) -> list[Column]:
    hex_digest = F.sha2(seed, 256)
    base64 = F.base64(F.unhex(hex_digest))
    alphanumeric = F.translate(base64, "+/=", "")
    return [
        hex_digest,
        F.upper(F.md5(seed)),
        base64,
        F.translate(base64, "+/=", "-_"),
        F.upper(alphanumeric),
    ]


def _find_match_spans(
    text: Column,
    pattern: str,
    group: int = 0,
    keep: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Return the ``start``, ``value_start`` and ``end`` offsets of each match whose value satisfies ``keep``.

    The value is capture group ``group``, which must end the pattern. Spark has no function that returns all match
    offsets, so they are computed as cumulative sums of the lengths of the matches and the gaps between them.
    """

    def to_span(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        return F.when(
            keep(value), _span_struct(end - F.length(match), end - F.length(value), end)
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        lengths = F.zip_with(
            gaps,
            matches,
            lambda gap, match: (F.length(gap) + F.length(match)).cast("long"),
        )
        return F.filter(
            F.zip_with(matches, let(lengths, _cumulative_sums), to_span),
            lambda span: span.isNotNull(),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _span_struct(start: Column, value_start: Column, end: Column) -> Column:
    return F.struct(
        start.alias("start"), value_start.alias("value_start"), end.alias("end")
    )


def _cumulative_sums(values: Column, block: int = 256) -> Column:
    """Compute inclusive prefix sums. Appending to an array copies it, so long arrays are summed in blocks."""
    zero = F.lit(0).cast("long")

    def accumulate(initial: Column, terms: Column) -> Column:
        return F.aggregate(
            terms,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks, lambda terms: F.aggregate(terms, zero, lambda acc, x: acc + x)
        )
        offsets = F.slice(accumulate(zero, block_totals), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                offsets,
                blocks,
                lambda offset, terms: F.slice(accumulate(offset, terms), 2, block),
            )
        )

    block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(block))
    return let(
        F.transform(block_starts, lambda start: F.slice(values, start, block)),
        accumulate_blocks,
    )


def _subtract_spans(spans: Column, excluded: Column) -> Column:
    """Return value spans not in ``excluded``. Packed integers can be hashed; structs would be compared pairwise."""

    def pack_span(span: Column) -> Column:
        return F.shiftleft(span["value_start"], 32) + span["end"]

    def unpack_span(packed: Column) -> Column:
        start = F.shiftright(packed, 32)
        return _span_struct(start, start, packed % 2**32)

    return F.transform(
        F.array_except(F.transform(spans, pack_span), F.transform(excluded, pack_span)),
        unpack_span,
    )
