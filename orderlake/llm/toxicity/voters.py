"""Cheap, noisy labelling functions for toxicity. Each one either fires on a text or abstains."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.words import HashIndex, Words, to_string_array, mix64

# A text's votes are packed into one bitmask. This limit bounds the number of distinct bitmasks in a corpus.
MAX_LABELLING_FUNCTIONS = 20

# English words that often, but not always, indicate abuse.
LEXICONS = {
    "name_calling": "bastard buffoon cretin dimwit fool idiot idiots imbecile jerk loser losers moron morons",
    "contempt": "brainless despicable disgusting dumb pathetic repulsive stupid ugly useless vile worthless",
    "dehumanising": "cockroaches filth garbage parasite parasites savages scum subhuman trash vermin",
    "profanity": "arsehole asshole bitch bullshit crap damn fuck fucking piss shit wanker",
    "violence": "exterminate kill lynch murder slaughter stab strangle torture",
}

# RE2 patterns for abusive phrases.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a (?:complete|total|waste of))\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:i|we)(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself|hope you die)\b",
    "masked_swearing": r"(?i)\b[abcdfs][*#]{2,}[a-z]{0,4}",
    "shouting": r"(?:\b[A-Z]{2,}\W+){3}[A-Z]{2,}!",
}

# Word prefixes of these byte lengths are also terms, so that the model generalises to other forms of a word.
_STEM_BYTES = (4, 5)

# A stem *recurs* if a different word shares it within this window. Long texts have many chance stems, but few recur.
_RECURRENCE_WORDS = 50
_POSITION_MASK = np.uint64(2**32 - 1)


class Terms:
    """The lowercase words, stems and recurring stems in a batch of texts, as ``hashes`` with their text indices."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.lower_case(texts)
        word_hash, rows = words.hashes(), words.owners()
        hashes, text_indices = [word_hash], [rows]
        for stem_length in _STEM_BYTES:
            long_words = np.flatnonzero(words.ends - words.starts > stem_length)
            stems = mix64(words.load(words.starts[long_words], stem_length))
            prev_idx, next_idx = _next_occurrences(stems)
            i, j = long_words[prev_idx], long_words[next_idx]
            recurring = next_idx[
                (j - i <= _RECURRENCE_WORDS)
                & (rows[i] == rows[j])
                & (word_hash[i] != word_hash[j])
            ]
            hashes += [stems, mix64(~stems[recurring])]
            text_indices += [rows[long_words], rows[long_words[recurring]]]
        self.texts = texts
        self.hashes = np.concatenate(hashes)
        self.owners = np.concatenate(text_indices)


class LabellingFunctions:
    """A set of labelling functions: lexicons (arrays of term hashes) and regex patterns, each firing on any match."""

    def __init__(
        self, lexicons: Mapping[str, np.ndarray], patterns: Mapping[str, str]
    ) -> None:
        self.names = [*lexicons, *patterns]
        if len(self.names) > MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"There can be {MAX_LABELLING_FUNCTIONS} voters at most; merge some lexicons or patterns."
            )
        self.terms = HashIndex(
            np.concatenate([np.empty(0, np.uint64), *lexicons.values()])
        )
        self._votes_of_term = np.zeros(len(self.terms), np.int64)
        for bit, hashes in enumerate(lexicons.values()):
            self._votes_of_term[self.terms.find(hashes)[1]] |= 1 << bit
        self._patterns = dict(enumerate(patterns.values(), start=len(lexicons)))

    def votes(self, terms: Terms) -> np.ndarray:
        """Return one bitmask per text, with bit i set if labelling function i fires."""
        votes = np.zeros(len(terms.texts), np.int64)
        positions, term_ids = self.terms.find(terms.hashes)
        np.bitwise_or.at(votes, terms.owners[positions], self._votes_of_term[term_ids])
        for bit, pattern in self._patterns.items():
            votes[
                pc.match_substring_regex(terms.texts, pattern)
                .fill_null(False)
                .to_numpy(False)
            ] |= (1 << bit)
        return votes


def hash_lexicon(words: str) -> np.ndarray:
    """Return the term hashes for a space-separated list of words."""
    return Words.lower_case(to_string_array([words])).hashes()


def _next_occurrences(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of hashes that occur again and the positions of their next occurrences."""
    keys = np.sort(hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64))
    order = (keys & _POSITION_MASK).view(np.int64)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    return order[duplicates], order[duplicates + 1]
