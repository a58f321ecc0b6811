"""Toxicity scoring with a weighted pattern grammar and an insult vocabulary learned from labelled documents.

Words are mapped to classes, and :mod:`tillwise.llm.abuse_grammar` scores each clause in context, so "you are an idiot"
scores much higher than "nobody here is an idiot", "you are not an idiot" or "he called you an idiot".
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    left,
    lit,
    log,
    lower,
    regexp_extract_all,
    replace,
    struct,
    when,
    xxhash64,
)

from tillwise.functions.evaluation import prevent_inlining
from tillwise.llm.abuse_grammar import (
    HARM,
    INSULT,
    QUOTE,
    WORD,
    WORD_CLASSES,
    ContextWeights,
    build_abuse_grammar,
)
from tillwise.llm.texts import sanitize_utf8
from tillwise.llm.transducers import total_weight
from tillwise.sources.scratch import materialize, materialize_with_metrics

# A term is either a whole word or a stem of one of these lengths followed by a wildcard that matches any suffix.
SUFFIX_WILDCARD = "*"
_STEM_LENGTHS = range(4, 9)

_WORD_PATTERN = r"[^\W\d_]+(?:'[^\W\d_]+)?"
_SPARK_WORD_PATTERN = r"\p{L}+(?:'\p{L}+)?"
_CLAUSE_DELIMITERS = frozenset(".!?;\n")
_TOKEN_PATTERN = re.compile(rf"{_WORD_PATTERN}|[.!?;\n,\"“”„«»]")

# A candidate term must occur mostly in toxic examples, and more often than chance would explain (measured in nats).
_MIN_PRECISION = 0.7
_MIN_LOG_LIKELIHOOD_RATIO = 6.0

# Examples already covered by a selected term are down-weighted. The minimum gain is in units of uncovered examples.
_COVERED_EXAMPLE_WEIGHT = 0.5
_MIN_GAIN = 1.75


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_candidates: int = 5_000,
) -> list[str]:
    """Learn the words and stems that predict toxicity from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Samples at most ``max_examples`` labelled ids per class by hash and evaluates at most ``max_candidates`` terms.
    These limits bound all data that is broadcast or collected.

    Null ids, labels and texts are ignored. An id with both labels is treated as toxic, and duplicate rows count once.
    Returns an empty list unless both classes have examples.
    """
    doc_labels = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(toxic) toxic"))
    )
    clean_labels, toxic_labels = (
        doc_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        for label in (0, 1)
    )
    words = regexp_extract_all(
        replace(lower("text"), lit("’"), lit("'")), lit(_SPARK_WORD_PATTERN), 0
    )
    examples = docs.select("doc_id", "text").join(
        broadcast(clean_labels.unionByName(toxic_labels)), "doc_id"
    )
    examples = (
        examples.select("toxic", "text")
        .distinct()
        .withColumn("words", prevent_inlining(array_distinct(words)))
    )
    # Near-duplicates usually share the MinHash of their word bigrams, so they count as one example in term selection.
    example_id = expr(
        "array_min(transform(words, (word, i) -> xxhash64(word, get(words, i + 1)))) as example"
    )
    examples, metrics = materialize_with_metrics(
        examples.select(example_id, "toxic", "words"),
        toxic_share=expr("try_divide(sum(size(words) * toxic), sum(size(words)))"),
    )
    if not 0 < (metrics["toxic_share"] or 0) < 1:
        return []

    occurrences = examples.select("example", "toxic", explode("words").alias("word"))
    candidates = materialize(
        _find_candidate_terms(occurrences, metrics["toxic_share"], max_candidates)
    )
    toxic_terms = occurrences.where("toxic = 1").select(
        "example", "word", explode(_expand_word_to_terms("word")).alias("term")
    )
    by_candidate = toxic_terms.join(broadcast(candidates), "term").groupBy(
        "term", "clean_uses"
    )
    return _choose_terms(
        by_candidate.agg(collect_set(struct("example", "word"))).collect()
    )


def score_toxicity(
    docs: DataFrame,
    insults: Iterable[str] = (),
    weights: ContextWeights = ContextWeights(),
    threshold: float = 1.2,
    passage_words: int = 200,
) -> DataFrame:
    """Add ``evidence``, a ``score`` from 0 to 1 that increases with it, and ``predicted`` (1 if ``score >= 0.5``).

    Evidence is the maximum total clause weight in a sliding window of ``passage_words``, so abuse is not diluted in
    long texts and scattered false positives do not accumulate. The score reaches 0.5 when evidence equals
    ``threshold``: one targeted insult or threat is enough, as are two untargeted insults. ``insults`` extends the
    grammar's built-in vocabulary, for example with terms from :func:`learn_insults`.

    Only ``text`` is read. Null and empty texts score 0, duplicate rows get the same score, and empty input gives empty
    output. Other columns pass through unless an output column has the same name.
    """
    classes = dict.fromkeys(insults, INSULT)
    classes |= {
        word: word_class
        for word_class, words in WORD_CLASSES.items()
        for word in words.split()
    }

    def compute_evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _ClauseScorer(classes, weights)
        for texts in batches:
            clauses = (scorer.matched_clauses(text.as_py()) for text in texts)
            yield pa.array(
                [_max_passage_weight(matched, passage_words) for matched in clauses],
                pa.float64(),
            )

    return (
        docs.withColumn(
            "evidence", arrow_udf(compute_evidence, "double")(sanitize_utf8("text"))
        )
        .withColumn("score", 1 - F.pow(0.5, col("evidence") / threshold))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def drop_toxic(docs: DataFrame, insults: Iterable[str] = (), **options) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    scored = score_toxicity(
        docs.select("text", struct("*").alias("row")), insults, **options
    )
    return scored.where("predicted = 0").select("row.*")


def _expand_word_to_terms(word_col: str) -> Column:
    stems = [
        when(
            F.length(word_col) >= length,
            concat(left(word_col, lit(length)), lit(SUFFIX_WILDCARD)),
        )
        for length in _STEM_LENGTHS
    ]
    return array_compact(array(word_col, *stems))


def _find_candidate_terms(
    occurrences: DataFrame, toxic_share: float, max_candidates: int
) -> DataFrame:
    """Return the terms most strongly associated with toxic examples, ranked by binomial log-likelihood ratio."""
    by_word = occurrences.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("uses")
    )
    by_term = by_word.select(
        "toxic", "uses", explode(_expand_word_to_terms("word")).alias("term")
    ).groupBy("term")
    toxic_count, occurrences = F.sum("toxic"), F.sum("uses")

    def compute_llr_term(count: Column, expected_share: float) -> Column:
        return when(
            count > 0, count * log(count / (occurrences * expected_share))
        ).otherwise(0)

    term_stats = by_term.agg(
        (occurrences - toxic_count).alias("clean_uses"),
        (toxic_count / (occurrences + 1)).alias("precision"),
        (
            compute_llr_term(toxic_count, toxic_share)
            + compute_llr_term(occurrences - toxic_count, 1 - toxic_share)
        ).alias("surprise"),
    )
    candidates = term_stats.where(
        (col("precision") >= _MIN_PRECISION)
        & (col("surprise") >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    return candidates.orderBy(desc("surprise"), "term").limit(max_candidates)


def _choose_terms(
    candidates: Sequence[tuple[str, int, list[tuple[int, str]]]],
) -> list[str]:
    """Select terms by greedy set cover of the toxic examples, which excludes words that only co-occur with insults.

    Each candidate holds a term, its clean occurrence count and its toxic occurrences as ``(example, word)`` pairs.
    Ties go to the most specific term, so a stem is only preferred if it matches several words.
    """
    covered_occurrences: set[tuple[int, str]] = set()
    covered_examples: set[int] = set()

    def build_heap_entry(
        term: str, clean_count: int, occurrences: list[tuple[int, str]]
    ) -> tuple:
        uncovered = Counter(
            example
            for example, word in occurrences
            if (example, word) not in covered_occurrences
        )
        precision = uncovered.total() / (uncovered.total() + clean_count + 1)
        # Flagging a text takes two untargeted insults, so count up to two words per example.
        coverage = sum(
            min(count, 2)
            * (_COVERED_EXAMPLE_WEIGHT if example in covered_examples else 1)
            for example, count in uncovered.items()
        )
        gain = precision * coverage if precision >= _MIN_PRECISION else 0.0
        return (
            -gain,
            term.endswith(SUFFIX_WILDCARD),
            -len(term),
            (term, clean_count, occurrences),
        )

    heap = sorted(build_heap_entry(*candidate) for candidate in candidates)
    selected_terms = []
    while heap and -heap[0][0] >= _MIN_GAIN:
        cached_entry = heapq.heappop(heap)
        term, _, occurrences = cached_entry[-1]
        if (updated_entry := build_heap_entry(*cached_entry[-1]))[0] != cached_entry[0]:
            heapq.heappush(heap, updated_entry)
        else:
            selected_terms.append(term)
            covered_occurrences.update(occurrences)
            covered_examples.update(example for example, _ in occurrences)
    return sorted(selected_terms)


class _ClauseScorer:
    """Splits text into clauses of word classes and runs the grammar on clauses that contain a trigger term."""

    def __init__(self, classes: dict[str, str], weights: ContextWeights):
        self._classes = classes
        self._stems = tuple(
            term.removesuffix(SUFFIX_WILDCARD)
            for term in classes
            if term.endswith(SUFFIX_WILDCARD)
        )
        self._grammar = build_abuse_grammar(weights)
        self._triggers = ahocorasick.Automaton()
        for term, word_class in classes.items():
            if word_class in (INSULT, HARM):
                self._triggers.add_word(term.removesuffix(SUFFIX_WILDCARD), term)
        self._triggers.make_automaton()

    def matched_clauses(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield the start and end token positions and the weight of each clause with an insult or a harm verb."""
        text = text.lower().replace("’", "'")
        if not any(self._triggers.iter(text)):
            return
        clause: list[str] = []
        for position, token in enumerate(_TOKEN_PATTERN.findall(f"{text}\n")):
            if token not in _CLAUSE_DELIMITERS:
                clause.append(
                    self._classes.get(token)
                    or (INSULT if token.startswith(self._stems) else WORD)
                )
                continue
            if INSULT in clause or HARM in clause:
                yield position - len(clause), position, total_weight(
                    self._grammar, clause
                )
            # An unclosed quote carries over to the next clause, until the end of the line.
            clause = [QUOTE] if token != "\n" and clause.count(QUOTE) % 2 else []


def _max_passage_weight(
    clauses: Iterable[tuple[int, int, float]], passage_words: int
) -> float:
    window: deque[tuple[int, float]] = deque()
    max_weight = 0.0
    for start, end, weight in clauses:
        while window and start - window[0][0] > passage_words:
            window.popleft()
        window.append((end, weight))
        max_weight = max(max_weight, sum(weight for _, weight in window))
    return max_weight
