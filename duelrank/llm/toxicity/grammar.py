"""Toxicity pattern grammar, composed from five small transducers over word classes.

The insult and threat transducers emit ``ATTACK`` at the end of a match. The negation and reported
speech transducers down-weight attacks within their scope. The target transducer applies a weight
at the end of each clause, depending on whether the clause addresses someone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from duelrank.llm.toxicity.transducer import Arc, Transducer

ALPHABET = (
    WORD := "word",
    INSULT := "insult",
    INTENSIFIER := "intensifier",
    INTENT := "intent",
    VIOLENCE := "violence",
    TARGET := "target",
    SPEAKER := "speaker",
    NEGATION := "negation",
    REPORT := "report",
    QUOTE := "quote",
    PAUSE := "pause",
    CONTRAST := "contrast",
    ATTACK := "attack",
)
CLAUSE_ENDS = (PAUSE, CONTRAST)

# Closed word classes in English, German, French and Spanish.
_WORDS_BY_CLASS = {
    INTENSIFIER: "absolute complete completely damn such total totally utter utterly völlig "
    "verdammter complètement sale maldito totalmente",
    INTENT: "will shall gonna going i'll we'll werde werden vais allons voy vamos",
    VIOLENCE: "kill murder hurt stab shoot strangle punch töte töten umbringen tuer frapper "
    "matar golpear",
    TARGET: "you you're your yourself yourselves du dich dir euch tu toi vous tú eres usted",
    SPEAKER: "i we ich wir je nous yo nosotros",
    NEGATION: "not no never nobody hardly isn't aren't wasn't weren't don't doesn't didn't won't "
    "wouldn't can't cannot nicht kein keine nie niemals pas jamais nunca",
    REPORT: "said says wrote writes told called claimed claims shouted quoted according sagte "
    "schrieb nannte dit écrit selon dijo escribió llamó según",
    CONTRAST: "but however aber sondern mais pero sino",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", ; : ( ) —",
}
WORD_CLASSES = {
    word: symbol for symbol, words in _WORDS_BY_CLASS.items() for word in words.split()
}

# Seed lexicon of common English insults, so the grammar works without training.
COMMON_INSULTS = (
    "bastard cretin dumbass idiot idiots imbecile moron morons scumbag stupid".split()
)


@dataclass(frozen=True)
class Grammar:
    """Pattern weights relative to an unmodified insult, and the scope length ``reach`` in words."""

    intensified: float = 1.5
    threat: float = 2.0
    announced_threat: float = 3.0
    targeted: float = 2.0
    negated: float = 0.05
    reported: float = 0.1
    reach: int = 3

    def compile(self) -> Transducer:
        """Build the five transducers and compose them into one."""
        rules = [
            (False, self._insult),
            ((0, None), self._threat),
            (0, self._negation),
            ((False, False, False), self._reported_speech),
            (False, self._target),
        ]
        return reduce(
            Transducer.compose,
            (Transducer.from_rule(ALPHABET, *rule) for rule in rules),
        )

    def _insult(self, intensified: bool, symbol: str) -> Arc:
        """Match ``INTENSIFIER? INSULT``."""
        if symbol == INSULT:
            return Arc(False, ATTACK, self.intensified if intensified else 1.0)
        return Arc(symbol == INTENSIFIER, symbol)

    def _threat(self, state: tuple[int, str | None], symbol: str) -> Arc:
        """Match ``INTENT? VIOLENCE TARGET`` or the verb-final ``INTENT TARGET VIOLENCE``."""
        intent_scope, prev_symbol = state
        if (prev_symbol, symbol) == (VIOLENCE, TARGET):
            return Arc(
                (0, None),
                ATTACK,
                self.announced_threat if intent_scope else self.threat,
            )
        if intent_scope and (prev_symbol, symbol) == (TARGET, VIOLENCE):
            # TARGET was already emitted and will weight the clause, so divide its factor out.
            return Arc((0, None), ATTACK, self.announced_threat / self.targeted)
        partial_match = symbol if symbol in (VIOLENCE, TARGET) else None
        return Arc((self._scope(intent_scope, symbol, INTENT), partial_match), symbol)

    def _negation(self, words_left: int, symbol: str) -> Arc:
        """Down-weight attacks that follow within ``reach`` words of a negation."""
        weight = self.negated if words_left and symbol == ATTACK else 1.0
        return Arc(self._scope(words_left, symbol, NEGATION), symbol, weight)

    def _reported_speech(self, state: tuple[bool, bool, bool], symbol: str) -> Arc:
        """Down-weight attacks that are quoted or attributed to someone other than the author."""
        quoted, reported, after_speaker = state
        weight = self.reported if (quoted or reported) and symbol == ATTACK else 1.0
        reported = (
            symbol == REPORT and not after_speaker or reported and symbol != CONTRAST
        )
        return Arc(
            (quoted != (symbol == QUOTE), reported, symbol == SPEAKER), symbol, weight
        )

    def _target(self, has_target: bool, symbol: str) -> Arc:
        """Up-weight clauses that address someone, whether before or after the attack."""
        if symbol in CLAUSE_ENDS:
            return Arc(False, symbol, self.targeted if has_target else 1.0)
        return Arc(has_target or symbol == TARGET, symbol)

    def _scope(self, words_left: int, symbol: str, trigger: str) -> int:
        """Return the remaining scope length after ``symbol``; only ``WORD`` decrements it."""
        if symbol == trigger:
            return self.reach
        return 0 if symbol in CLAUSE_ENDS else max(0, words_left - (symbol == WORD))
