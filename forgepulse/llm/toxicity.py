"""Score toxicity by matching clauses against a weighted pattern grammar.

Training on labelled documents extends the insult lexicon with words and stems, and fits the
grammar weights. Clause scores are combined with a noisy-OR: a document is toxic if any of its
matched clauses is.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    make_valid_utf8,
    row_number,
    xxhash64,
)

from forgepulse.functions.columns import named_columns
from forgepulse.llm import abuse_grammar, arrays
from forgepulse.llm.abuse_grammar import (
    INSULTS,
    INTENTS,
    PRIOR_WEIGHTS,
    SEED_WORDS,
    Symbol,
)
from forgepulse.llm.columns import annotate, text_or_empty
from forgepulse.llm.sampling import bounded_sample
from forgepulse.llm.transducers import Transducer
from forgepulse.runtime import materialize, measure

# A term is either a whole word or a stem: a word prefix followed by a hyphen.
STEM_LENGTHS = range(3, 9)

VOTES_PER_TEXT = 3
MIN_VOTES = 3
MIN_REFUTING_DOCUMENTS = 10

# Minimum precision (toxic fraction of a term's documents) for low- and high-confidence insults.
LOW_PRECISION_THRESHOLD = 0.4
HIGH_PRECISION_THRESHOLD = 0.95

# A term is selected only if the p-value of its toxic document count is below this level.
SIGNIFICANCE = 0.001

PRIOR_STRENGTH = 0.5
FIT_STEPS = 300

# Regex replacements that leave only words, punctuation and whitespace. A newline closes a quote.
_NORMALIZATION_RULES = (
    ("’", "'"),
    (r'(^|[\s(:])["“„«]', r"\1 “ "),
    ('["»”]', " ” "),
    ("\n", " ” . "),
    (r"[^\pL\pM\pN\x00-\x7f“”]", " "),
    (r"\B'|'\B", " "),
)
_PUNCTUATION_SYMBOLS = {
    "“": Symbol.OPEN_QUOTE,
    "”": Symbol.CLOSE_QUOTE,
    ",": Symbol.PAUSE,
}
_PUNCTUATION_SYMBOLS |= dict.fromkeys(".!?;", Symbol.CLAUSE_END)


def _seed_lexicon() -> dict[str, Symbol]:
    return {
        word: symbol for symbol, words in SEED_WORDS.items() for word in words.split()
    } | _PUNCTUATION_SYMBOLS


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, grammar weights, and the `background` probability that unmatched text is toxic."""

    lexicon: dict[str, Symbol] = field(default_factory=_seed_lexicon)
    weights: dict[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    background: float = 0.02
    grammar: Transducer = field(default_factory=abuse_grammar.build_grammar)

    def predict(self, texts: pa.Array) -> dict:
        """Return the `score` and the parameter names of matched `clauses` for non-null texts."""
        clauses = self._match(texts)
        logits = [
            sum(map(self.weights.get, clause))
            for matches in clauses
            for clause in matches
        ]
        row_ids = arrays.segment_ids([len(matches) for matches in clauses])
        hazards = np.bincount(row_ids, np.logaddexp(0, logits), len(texts))
        return {
            "score": 1 - (1 - self.background) * np.exp(-hazards),
            "clauses": clauses,
        }

    def _match(self, texts: pa.Array) -> list[list[list[str]]]:
        tokens = _tokenize(texts)
        lexicon_terms = pa.array(self.lexicon.keys())
        indices = pc.coalesce(
            *[
                pc.index_in(terms, lexicon_terms)
                for terms in _extract_terms(tokens.vocabulary)
            ]
        )
        symbol_lookup = np.array([*self.lexicon.values(), Symbol.OTHER], np.uint8)
        symbols = symbol_lookup[indices.fill_null(-1).to_numpy()][tokens.codes]
        offsets = arrays.lengths_to_offsets(tokens.counts)

        def find_rows_with(*targets: Symbol) -> np.ndarray:
            return (
                np.searchsorted(
                    offsets, np.flatnonzero(np.isin(symbols, targets)), "right"
                )
                - 1
            )

        threat_rows = np.intersect1d(
            find_rows_with(*INTENTS), find_rows_with(Symbol.VIOLENCE)
        )
        clauses = [[] for _ in range(len(texts))]
        for row in np.union1d(find_rows_with(*INSULTS), threat_rows):
            row_symbols = symbols[offsets[row] : offsets[row + 1]].tolist()
            clauses[row] += abuse_grammar.match_clauses(self.grammar, row_symbols)
        return clauses


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 and `clauses`, the patterns found in each matched clause.

    Scores depend only on the full text, so duplicate rows get equal scores. Null or empty text has
    no clauses and gets the model's background score. Empty input produces empty output, and
    existing `score` and `clauses` columns are replaced.
    """
    return annotate(docs, model.predict, "score double, clauses array<array<string>>")


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labels: int = 30_000
) -> ToxicityModel:
    """Train on the full texts of a hash-based sample of up to `max_labels` (doc_id, toxic) labels.

    Null labels and ids are skipped, and an id with conflicting labels counts as toxic. Examples
    are deduplicated by text and label. Returns the default model unless both classes are present.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        *named_columns(toxic="max(int(toxic) <> 0)")
    )
    sampled_labels = bounded_sample(valid_labels, max_labels, xxhash64("doc_id"))
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    examples = materialize(
        texts.join(broadcast(sampled_labels), "doc_id").drop("doc_id").distinct()
    )
    base_rate = measure(examples, rate="avg(int(toxic))").rate
    if base_rate in (None, 0, 1):
        return ToxicityModel()
    model = ToxicityModel(lexicon=_learn_lexicon(examples, base_rate))
    return _fit_weights(model, examples)


def _tokenize(texts: pa.Array) -> arrays.TokenizedTexts:
    """Split texts into lowercase words and punctuation marks."""
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _NORMALIZATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    data, offsets = arrays.flatten_strings(texts)
    characters = [chr(byte) for byte in range(256)]
    in_word = np.array(
        [c.isalnum() or c == "'" or not c.isascii() for c in characters]
    )[data]
    in_token = in_word | np.array([c in _PUNCTUATION_SYMBOLS for c in characters])[data]
    continues_word = np.append(in_word, False) & np.append(False, in_word)
    continues_word[offsets] = False
    starts = np.flatnonzero(in_token & ~continues_word[:-1])
    lengths = np.flatnonzero(in_token & ~continues_word[1:]) + 1 - starts
    encoded = arrays.pack(
        data[in_token], arrays.lengths_to_offsets(lengths)
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, offsets))
    return arrays.TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string()), counts
    )


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the words followed by one array per stem length, null where a word is too short."""
    stems = [
        pc.if_else(
            pc.greater_equal(pc.utf8_length(words), length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "-", ""
            ),
            None,
        )
        for length in STEM_LENGTHS
    ]
    return [words, *stems]


class _LabelledChunk(NamedTuple):
    """Labelled texts with their distinct `terms`, and each word's row and term ids (`numbers`)."""

    toxic: np.ndarray
    terms: pa.Array
    rows: np.ndarray
    numbers: np.ndarray


def _iter_labelled_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_LabelledChunk]:
    """Yield tokenized chunks of labelled texts. The term id is -1 for stems longer than a word."""
    for batch in batches:
        for chunk_slice in arrays.iter_chunk_slices(
            batch["text"], 2 * arrays.CHUNK_BYTES
        ):
            tokens = _tokenize(batch["text"][chunk_slice])
            terms = pa.concat_arrays(
                _extract_terms(tokens.vocabulary)
            ).dictionary_encode()
            term_ids = (
                terms.indices.fill_null(-1)
                .to_numpy()
                .reshape(len(STEM_LENGTHS) + 1, -1)
            )
            toxic = batch["toxic"][chunk_slice].to_numpy(zero_copy_only=False)
            row_ids = arrays.segment_ids(tokens.counts)
            yield _LabelledChunk(
                toxic, terms.dictionary, row_ids, term_ids[:, tokens.codes]
            )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for toxic, terms, row_ids, term_ids in _iter_labelled_chunks(batches):
        pairs = np.sort((row_ids << 32 | term_ids)[term_ids >= 0])
        row_ids, term_ids = np.divmod(pairs[arrays.run_start_mask(pairs)], 1 << 32)
        doc_counts = np.bincount(term_ids, minlength=len(terms))
        toxic_counts = np.bincount(term_ids[toxic[row_ids]], minlength=len(terms))
        yield pa.record_batch({"term": terms, "n": doc_counts, "n_toxic": toxic_counts})


def _distinct_words(texts: pa.Array) -> dict:
    codes, vocabulary, counts = _tokenize(texts)
    row_ids, codes = np.divmod(
        np.unique(arrays.segment_ids(counts) << 32 | codes), 1 << 32
    )
    offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
    return {"words": pa.ListArray.from_arrays(offsets, vocabulary.take(codes))}


def _count_votes(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Map each word to its highest-`merit` term, then count each text's top terms as votes."""
    stems = [
        f"if(length(word) >= {n}, left(word, {n}) || '-', NULL)" for n in STEM_LENGTHS
    ]
    tokenized = annotate(texts, _distinct_words, "words array<string>")
    words = tokenized.selectExpr("xxhash64(text) AS voter", "words")
    words = words.selectExpr("voter", "explode(words) AS word")
    word_terms = words.selectExpr(
        "*", f"explode(array(word, {', '.join(stems)})) AS term"
    )
    best_term = named_columns(best="min(struct(-merit, term, n, precision))")
    candidates = (
        word_terms.join(terms, "term")
        .groupBy("voter", "word")
        .agg(*best_term)
        .drop("word")
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("voter").orderBy("best"))
    votes = candidates.withColumn("place", rank).filter(f"place <= {VOTES_PER_TEXT}")
    return votes.groupBy("best.term", "best.n", "best.precision").count()


def _select_significant_terms(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return significant terms with a `merit` score, plus seed insults `refuted` by the labels."""
    counts = examples.mapInArrow(_count_terms, "term string, n bigint, n_toxic bigint")
    counts = counts.groupBy("term").agg(
        *named_columns(n="sum(n)", precision="sum(n_toxic) / sum(n)")
    )
    # Exponent of the Chernoff bound on seeing this many toxic documents at the base rate.
    evidence = expr(
        f"""n * (precision * ln(precision / {base_rate})
                 + coalesce((1 - precision) * ln((1 - precision) / {1 - base_rate}), 0))"""
    )
    is_precise = expr(
        f"precision >= {LOW_PRECISION_THRESHOLD} AND precision > {base_rate}"
    )
    is_significant = is_precise & (evidence > -log(SIGNIFICANCE))
    is_seed = col("term").isin(SEED_WORDS[Symbol.INSULT].split())
    is_refuted = is_seed & expr(
        f"precision <= {base_rate} AND n >= {MIN_REFUTING_DOCUMENTS}"
    )
    # Penalize shorter stems, which match more benign words and so risk more false positives.
    penalty_exponent = (
        f"if(endswith(term, '-'), {STEM_LENGTHS.stop + 1} - length(term), 0)"
    )
    merit = evidence * expr(f"pow(0.95D, {penalty_exponent})")
    selected = counts.filter(is_significant | is_refuted).withColumn(
        "refuted", is_refuted
    )
    return materialize(selected.withColumn("merit", merit))


def _learn_lexicon(examples: DataFrame, base_rate: float) -> dict[str, Symbol]:
    """Extend the seed lexicon with learned terms and disable seed insults refuted by the labels.

    Rare words in toxic texts can look significant too, so each toxic text votes only for its top
    `VOTES_PER_TEXT` terms and a term needs `MIN_VOTES`. This yields no more terms than texts.
    """
    candidates = _select_significant_terms(examples, base_rate)
    votes = _count_votes(examples.filter("toxic"), candidates.filter("NOT refuted"))
    # Smooth with a pseudocount of one non-toxic document so rare terms stay low-confidence.
    is_confident = f"precision * n / (n + 1) >= {HIGH_PRECISION_THRESHOLD}"
    accepted = (
        votes.filter(f"count >= {MIN_VOTES}").selectExpr("term", is_confident).collect()
    )
    symbol_by_confidence = {False: Symbol.DOUBTFUL_INSULT, True: Symbol.LEARNED_INSULT}
    learned = {
        term: symbol_by_confidence[confident] for term, confident in sorted(accepted)
    }
    refuted = {row.term: Symbol.OTHER for row in candidates.filter("refuted").collect()}
    return learned | _seed_lexicon() | refuted


def _fit_weights(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit maximum a posteriori weights with AdaGrad, L2-regularized towards `PRIOR_WEIGHTS`.

    All examples are used. A text's clauses with identical features are grouped and weighted by
    their count.
    """

    def extract_features(texts: pa.Array) -> dict:
        return {
            "clauses": [
                _count_clauses(matches) for matches in model.predict(texts)["clauses"]
            ]
        }

    matched = annotate(
        examples,
        extract_features,
        "clauses array<struct<counts: array<bigint>, n: bigint>>",
    )
    groups = matched.groupBy("toxic", "clauses").count().collect()
    unmatched = {group.toxic: group["count"] for group in groups if not group.clauses}
    background = (unmatched.get(True, 0) + model.background) / (
        sum(unmatched.values()) + 1
    )

    groups = sorted(group for group in groups if group.clauses)
    clauses = [clause for group in groups for clause in group.clauses]
    features = np.array([clause.counts for clause in clauses]).reshape(
        -1, len(PRIOR_WEIGHTS)
    )
    clause_counts = np.array([clause.n for clause in clauses])
    group_ids = arrays.segment_ids(
        np.array([len(group.clauses) for group in groups], int)
    )
    toxic, group_sizes = (
        np.array([group[name] for group in groups]) for name in ("toxic", "count")
    )
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weights = prior.copy()
    squared_grad_sum = np.full(len(prior), 1e-9)
    for _ in range(FIT_STEPS):
        hazards = np.logaddexp(0, features @ weights)
        p_nontoxic = (1 - background) * np.exp(
            -np.bincount(group_ids, clause_counts * hazards, len(groups))
        )
        hazard_grads = group_sizes * np.where(toxic, p_nontoxic / (1 - p_nontoxic), -1)
        gradient = (
            hazard_grads[group_ids] * clause_counts * -np.expm1(-hazards)
        ) @ features
        gradient -= PRIOR_STRENGTH * (weights - prior)
        squared_grad_sum += gradient**2
        weights += gradient / np.sqrt(squared_grad_sum)
    return replace(
        model, weights=dict(zip(PRIOR_WEIGHTS, weights.tolist())), background=background
    )


def _count_clauses(clauses: Sequence[Sequence[str]]) -> list[dict]:
    """Return the clauses' distinct feature vectors (`counts`), sorted, with frequencies (`n`)."""
    frequencies = Counter(tuple(map(clause.count, PRIOR_WEIGHTS)) for clause in clauses)
    return [{"counts": counts, "n": n} for counts, n in sorted(frequencies.items())]
