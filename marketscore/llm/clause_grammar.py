"""A weighted finite-state grammar for verbal attacks within a clause.

Words are read as one of ten symbols. Each transducer rewrites symbols and
weighs them; composed, they weigh an insult by its surroundings: denied
("not an idiot"), quoted ("he said they are idiots"), or aimed at someone.
A word with a harmless sense, such as an animal's name, insults only when it is said
of someone, and a threat needs an intent before it and its victim right after it.
"""

from __future__ import annotations

from dataclasses import dataclass

INSULT, DOUBTFUL, THREAT, OTHER = "insult", "doubtful", "threat", "other"
TARGET, BEING, CALLING, INTENT, NEGATION, REPORT = "target", "being", "calling", "intent", "negation", "report"
SYMBOLS = (INSULT, DOUBTFUL, THREAT, TARGET, BEING, CALLING, INTENT, NEGATION, REPORT, OTHER)
ATTACKS = (INSULT, THREAT)
DENIED, QUOTED = "denied", "quoted"

INSULTS = "asshole bastard bitch coward cretin idiot imbecile jerk liar loser moron pathetic scum stupid weirdo worthless".split()
#: Words that also have a harmless sense.
DOUBTFUL_INSULTS = "clown disgusting dumb filth fool parasite pig rat trash ugly vermin".split()
THREATS = "beat burn crush destroy hang hunt hurt kill murder punch shoot stab strangle".split()
#: English, German, French and Spanish.
WORDS = {
    TARGET: (
        "you your yours yourself u ur he him his she her they them these those "
        "du dich dir ihr ihn ihm tu toi vous ils elles tú usted ustedes ellos ellas"
    ).split(),
    BEING: "are is was were be bist seid sind ist es êtes est sont eres son".split(),
    CALLING: "you're he's she's they're".split(),
    INTENT: (
        "will i'll we'll they'll gonna going shall should must let's want wanna gotta "
        "werde werden wollen vais allons voy vamos"
    ).split(),
    NEGATION: (
        "not no never neither nor without isn't aren't wasn't weren't don't doesn't didn't won't can't "
        "nicht kein keine keinen nie niemals pas jamais aucun nunca jamás tampoco"
    ).split(),
    REPORT: (
        "said says say called calls quoted quotes reported reports claimed claims wrote writes allegedly "
        "sagte sagt nannte nennt schrieb disait déclaré écrit appelé dijo dice llamó escribió"
    ).split(),
}
SYMBOL_OF = {word: symbol for symbol, words in WORDS.items() for word in words}

#: A negation reaches so many words.
NEGATION_REACH = 3
#: A doubtful insult is said of someone up to so many words after "they are".
CALLING_REACH = 2
#: Weight of an attack that is denied, quoted, or threatens; of a clause that also names a target.
DENIED_WEIGHT, QUOTED_WEIGHT, THREAT_WEIGHT, AIMED_WEIGHT = 0.2, 0.5, 0.7, 1.5


@dataclass(frozen=True)
class Transducer:
    """``steps`` maps (state, symbol) to (state, symbol out, weight); the first state is 0.

    A symbol without a step is passed on unchanged. ``final`` weighs the whole
    clause by the state it ends in.
    """

    steps: dict
    final: dict

    def step(self, state, symbol):
        return self.steps.get((state, symbol), (state, symbol, 1.0))

    def then(self, other: "Transducer", symbols=SYMBOLS) -> "Transducer":
        """The transducer that feeds this one's output to ``other``."""
        steps, final, todo, seen = {}, {}, [(0, 0)], {(0, 0): 0}
        while todo:
            pair = todo.pop()
            final[seen[pair]] = self.final.get(pair[0], 1.0) * other.final.get(pair[1], 1.0)
            for symbol in symbols:
                a, passed, first = self.step(pair[0], symbol)
                b, out, second = other.step(pair[1], passed)
                if (a, b) not in seen:
                    seen[a, b] = len(seen)
                    todo.append((a, b))
                steps[seen[pair], symbol] = (seen[a, b], out, first * second)
        return Transducer(steps, final)


def _victim() -> Transducer:
    """Read from the end: keeps a threat only where its target is the next word."""
    steps = {(0, THREAT): (0, OTHER, 1.0)} | {(1, x): (0, x, 1.0) for x in SYMBOLS}
    return Transducer(steps | {(state, TARGET): (1, TARGET, 1.0) for state in (0, 1)}, {})


def _intent() -> Transducer:
    """Keeps a threat only after an intent."""
    return Transducer({(0, INTENT): (1, INTENT, 1.0), (0, THREAT): (0, OTHER, 1.0)}, {})


def _calling() -> Transducer:
    """Makes a doubtful word an insult where it is said of someone.

    States: 0 nothing, 1 right after a target, below 0 the words left after "they are".
    """
    steps = {}
    for state in range(-CALLING_REACH, 2):
        following = min(state + 1, 0) if state < 0 else 0
        steps |= {(state, x): (following, x, 1.0) for x in SYMBOLS}
        steps[state, DOUBTFUL] = (following, INSULT if state else OTHER, 1.0)
        steps[state, TARGET] = (1, TARGET, 1.0)
        steps[state, CALLING] = (-CALLING_REACH, TARGET, 1.0)
    steps[1, BEING] = (-CALLING_REACH, BEING, 1.0)
    return Transducer(steps, {})


def _denial() -> Transducer:
    steps = {}
    for left in range(NEGATION_REACH + 1):
        for symbol in SYMBOLS:
            out = DENIED if left and symbol in ATTACKS else symbol
            steps[left, symbol] = (max(left - 1, 0), out, 1.0)
        steps[left, NEGATION] = (NEGATION_REACH, NEGATION, 1.0)
    return Transducer(steps, {})


def _reported_speech() -> Transducer:
    return Transducer({(0, REPORT): (1, REPORT, 1.0)} | {(1, x): (1, QUOTED, 1.0) for x in ATTACKS}, {})


def _attack() -> Transducer:
    """States: 0 nothing yet, 1 a target, 2 an attack, 3 both."""
    steps = {}
    for state in range(4):
        steps |= {(state, x): (state, x, 0.0) for x in SYMBOLS}
        steps[state, TARGET] = (state | 1, TARGET, 0.0)
        for symbol, weight in ((INSULT, 1.0), (THREAT, THREAT_WEIGHT)):
            steps[state, symbol] = (state | 2, symbol, weight)
        steps[state, DENIED] = (state, DENIED, DENIED_WEIGHT)
        steps[state, QUOTED] = (state, QUOTED, QUOTED_WEIGHT)
    return Transducer(steps, {3: AIMED_WEIGHT})


VICTIM = _victim()
GRAMMAR = _calling().then(_intent()).then(_denial()).then(_reported_speech()).then(_attack())


def clause_weights(symbols: list[str]) -> list[float]:
    """The weight of each symbol of a clause."""
    state, read = 0, []
    for symbol in reversed(symbols):
        state, symbol, _ = VICTIM.step(state, symbol)
        read.append(symbol)
    state, weights = 0, []
    for symbol in reversed(read):
        state, _, weight = GRAMMAR.step(state, symbol)
        weights.append(weight)
    return [w * GRAMMAR.final[state] for w in weights]
