"""Normalize texts into templates: lowercase words, with typed placeholders for numbers, names and units.

Any capitalized word is treated as a name, even at the start of a sentence, where names are common. A copy with
different casing therefore has a different template, so each text also gets a literal representation with no
placeholders.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderlake.llm.words import (
    HashIndex,
    Words,
    to_string_array,
    in_range,
    window_hashes,
    within_text_mask,
)

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, currency and others. They are only recognized directly after a number.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen usd eur gbp
    percent degree degrees mph kph hz watt watts kw kwh volt volts joule joules calories kb mb gb tb
"""

_NUMBER, _NAME, _UNIT = 1, 2, 3
_NUMBER_WORDS, _UNITS = (
    HashIndex(Words.lower_case(to_string_array([words])).hashes())
    for words in (NUMBER_WORDS, UNITS)
)


@dataclass(frozen=True)
class SymbolSequence:
    """A batch of texts as a flat array of ``symbols``, each a word hash or a placeholder type.

    Symbol i belongs to text ``owners[i]`` and spans that text's words ``firsts[i]:stops[i]``. ``values[i]`` is a hash
    of the words that a placeholder replaced, or 0 for any other symbol.
    """

    is_template: bool
    symbols: np.ndarray
    values: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray

    def hashes(self, width: int) -> np.ndarray:
        """Return the hash of the window at each position, including windows that :meth:`usable` rejects."""
        return window_hashes(self.symbols, width, seed=2 * width + self.is_template)

    def usable(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Filter ``positions`` to windows that lie within a single text and are not redundant.

        A template window must contain a placeholder; otherwise the literal representation already covers it.
        """
        positions = positions[within_text_mask(self.owners, width)[positions]]
        if not self.is_template:
            return positions
        return positions[self._values_in(positions, width).any(axis=1)]

    def slots(self, positions: np.ndarray, width: int) -> pa.ListArray:
        """Return each window's placeholder values, from left to right."""
        values = self._values_in(positions, width)
        offsets = np.append(0, np.cumsum(np.count_nonzero(values, axis=1)))
        return pa.ListArray.from_arrays(offsets, values[values != 0].view(np.int64))

    def plain_words(self, positions: np.ndarray, width: int) -> pa.ListArray:
        """Return the positions, within their text, of each window's literal (non-placeholder) words."""
        is_literal = self._values_in(positions, width) == 0
        offsets = np.append(0, np.cumsum(is_literal.sum(axis=1)))
        return pa.ListArray.from_arrays(
            offsets, self.firsts[positions[:, None] + np.arange(width)][is_literal]
        )

    def _values_in(self, positions: np.ndarray, width: int) -> np.ndarray:
        return self.values[positions[:, None] + np.arange(width)]


def iter_symbol_sequences(texts: pa.Array) -> Iterator[SymbolSequence]:
    """Yield the literal sequence, then the template sequence.

    In the template, adjacent placeholders of the same type, such as a full name or 1,250.5, merge into one symbol.
    """
    words = Words.lower_case(texts)
    cased_words = Words.alphanumeric(texts)
    hashes, text_idx = words.hashes(), words.owners()
    positions = np.arange(len(hashes)) - words.bounds[text_idx]
    yield SymbolSequence(
        False, hashes, np.zeros_like(hashes), text_idx, positions, positions + 1
    )

    types = np.zeros(len(hashes), np.uint8)
    types[words.load(words.starts, 2) != cased_words.load(cased_words.starts, 2)] = (
        _NAME
    )
    types[in_range(words.data[words.starts], "0", "9")] = _NUMBER
    types[_NUMBER_WORDS.find(hashes)[0]] = _NUMBER
    unit_idx = _UNITS.find(hashes)[0]
    types[unit_idx[(positions[unit_idx] > 0) & (types[unit_idx - 1] == _NUMBER)]] = (
        _UNIT
    )

    run_starts = np.flatnonzero(
        (types == 0) | (types != np.roll(types, 1)) | (positions == 0)
    )
    types = types[run_starts]
    starts = positions[run_starts]
    symbols = np.where(types > 0, types, hashes[run_starts])
    values = np.add.reduceat(hashes, run_starts) * (types > 0)
    yield SymbolSequence(
        True,
        symbols,
        values,
        text_idx[run_starts],
        starts,
        starts + np.diff(run_starts, append=len(hashes)),
    )
