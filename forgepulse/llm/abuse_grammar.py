"""A pattern grammar for abusive clauses, composed from five finite-state transducers.

The first two tag insults and threats as `ABUSE`. The others weight that tag by context: whether it
has a target, is negated, or is reported speech. Most states count the tokens remaining in a cue
word's scope.
"""

from collections.abc import Sequence
from enum import IntEnum

from forgepulse.llm.transducers import Arc, Transducer

Symbol = IntEnum(
    "Symbol",
    "OTHER INSULT LEARNED_INSULT DOUBTFUL_INSULT INTENSIFIER INTENT VIOLENCE TARGET NEGATION "
    "REPORT OPEN_QUOTE CLOSE_QUOTE PAUSE CLAUSE_END ABUSE SPEAKER THIRD_PARTY FUTURE",
    start=0,
)
INSULTS = (Symbol.INSULT, Symbol.LEARNED_INSULT, Symbol.DOUBTFUL_INSULT)
INTENTS = (Symbol.INTENT, Symbol.FUTURE)
TARGETS = (Symbol.TARGET, Symbol.THIRD_PARTY)

# English cue words for each class. Insults in any language are also learned from labeled data.
SEED_WORDS = {
    Symbol.INSULT: "idiot idiots moron morons imbecile cretin stupid dumb loser losers scum "
    "worthless pathetic disgusting jerk bastard asshole bitch",
    Symbol.INTENSIFIER: "such total complete absolute utter fucking damn bloody",
    Symbol.INTENT: "i'll we'll should deserve deserves hope go",
    Symbol.FUTURE: "will gonna going",
    Symbol.SPEAKER: "i we i've we've",
    Symbol.THIRD_PARTY: "he he's she she's they they're",
    Symbol.VIOLENCE: "kill murder stab shoot strangle hurt beat die",
    Symbol.TARGET: "you you're your yourself u ur him her them",
    Symbol.NEGATION: "not never no nobody isn't aren't wasn't weren't don't won't wouldn't",
    Symbol.REPORT: "said says called calls wrote writes told claimed shouted quoted according",
}

# Prior log-odds that a clause is abusive. `clause` is a bias term, added once per clause.
PRIOR_WEIGHTS = {
    "clause": -1.0,
    "insult": 1.5,
    "learned_insult": 1.5,
    "doubtful_insult": 0.0,
    "diluted": -1.0,
    "repeated": 1.0,
    "threat": 0.0,
    "foretold": -3.0,
    "intensified": 1.0,
    "targeted": 2.0,
    "negated": -5.0,
    "reported": -4.0,
}

DILUTION_THRESHOLD_TOKENS = 128

_REPORTING_STATES = ("verb", "report")


def _insult_transition(intensified: bool, symbol: Symbol) -> Arc:
    if symbol in INSULTS:
        return Arc(
            False, Symbol.ABUSE, (symbol.name.lower(), *["intensified"] * intensified)
        )
    return Arc(symbol == Symbol.INTENSIFIER, symbol)


def _threat_transition(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Tag violence shortly after an intent cue. Third-party future actions also get `foretold`."""
    intent_window, is_third_party = state
    if symbol == Symbol.VIOLENCE and intent_window:
        return Arc((0, False), Symbol.ABUSE, ("threat", *["foretold"] * is_third_party))
    if symbol in INTENTS:
        return Arc((3, is_third_party and symbol == Symbol.FUTURE), symbol)
    if remaining := _decrement_window(intent_window, symbol):
        return Arc((remaining, is_third_party), symbol)
    return Arc((0, symbol == Symbol.THIRD_PARTY), symbol)


def _target_transition(state: tuple[int, int], symbol: Symbol) -> Arc:
    """Emit `targeted` when a target appears shortly before or right after the abuse."""
    target_window, abuse_window = (
        _decrement_window(window, symbol) for window in state
    )
    if symbol == Symbol.ABUSE:
        return (
            Arc((target_window, 0), symbol, ("targeted",))
            if state[0]
            else Arc((0, 2), symbol)
        )
    if symbol in TARGETS:
        return Arc((4, 0), symbol, ("targeted",) if state[1] else ())
    return Arc((target_window, abuse_window), symbol)


def _negation_transition(denied: int, symbol: Symbol) -> Arc:
    features = ("negated",) if symbol == Symbol.ABUSE and denied else ()
    scope = {Symbol.NEGATION: 4, Symbol.PAUSE: 0}.get(
        symbol, _decrement_window(denied, symbol)
    )
    return Arc(scope, symbol, features)


def _reported_speech_transition(state: tuple[str, bool], symbol: Symbol) -> Arc:
    """Emit `reported` for abuse inside a quotation or in the scope of a reporting verb.

    A verb's scope ends at the next pause or clause end, ignoring pauses right after the verb.
    First-person reports ("I said") open no scope, because the speaker is repeating their own words.
    """
    mode, in_quote = state
    features = (
        ("reported",)
        if symbol == Symbol.ABUSE and (in_quote or mode in _REPORTING_STATES)
        else ()
    )
    if symbol == Symbol.REPORT:
        mode = "own" if mode == "speaker" else "verb"
    elif symbol == Symbol.CLAUSE_END or (symbol == Symbol.PAUSE and mode != "verb"):
        mode = "own"
    elif mode in _REPORTING_STATES:
        mode = "report"
    else:
        mode = "speaker" if symbol == Symbol.SPEAKER else "own"
    in_quote = symbol == Symbol.OPEN_QUOTE or (
        in_quote and symbol != Symbol.CLOSE_QUOTE
    )
    return Arc((mode, in_quote), symbol, features)


def _decrement_window(window: int, symbol: Symbol) -> int:
    return 0 if symbol == Symbol.CLAUSE_END else max(0, window - 1)


# Start state and transition function of each transducer, in composition order.
STAGES = (
    (False, _insult_transition),
    ((0, False), _threat_transition),
    ((0, 0), _target_transition),
    (0, _negation_transition),
    (("own", False), _reported_speech_transition),
)


def build_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers."""
    grammar = Transducer.build(*STAGES[0], Symbol)
    for start_state, transition in STAGES[1:]:
        grammar = grammar.compose(
            Transducer.build(start_state, transition, grammar.outputs)
        )
    return grammar


def match_clauses(grammar: Transducer, symbols: Sequence[int]) -> list[list[str]]:
    """Return, for each clause containing abuse, the features whose weights sum to its score.

    Low-confidence insults occur by chance in any long text. Clauses containing one therefore get a
    `diluted` feature per doubling of the text length and a `repeated` feature per doubling of the
    number of matched clauses.
    """
    clause_end = Symbol.CLAUSE_END
    clauses = []
    features = []
    for _, output, arc_features in grammar.run([*symbols, clause_end]):
        features += arc_features
        if features and output == clause_end:
            clauses.append(["clause", *features])
            features = []
    density = ["diluted"] * (len(symbols) // DILUTION_THRESHOLD_TOKENS).bit_length()
    density += ["repeated"] * max(0, len(clauses) - 1).bit_length()
    return [
        clause + density if "doubtful_insult" in clause else clause
        for clause in clauses
    ]
