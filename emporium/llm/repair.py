"""Re-Pair grammar compression of token id sequences."""

from __future__ import annotations

import numpy as np

from emporium.llm.texts import expand

_SLOTS = 20


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int, min_count: int = 64, max_passes: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent neighbouring pairs by new symbols again and again.

    ``ends`` holds the positions after each document; no pair crosses them.
    Each pass gives a symbol to every pair that occurs ``min_count`` times or
    more. Where such pairs overlap, the more frequent one is replaced and the
    other waits for a later pass. Returns the symbols that remain, the bounds
    of the documents in them, and the rules: symbol ``first_rule`` + i stands
    for the two symbols rules[i].
    """
    symbols = ids.astype(np.int64)
    closes = np.zeros(len(symbols), dtype=bool)
    closes[ends - 1] = True
    rules = [np.zeros((0, 2), dtype=np.int64)]
    n_rules = 0
    for _ in range(max_passes):
        if len(symbols) < 2:
            break
        pairs = (symbols[:-1] << 32) | symbols[1:]
        slot = ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int32)
        slot[closes[:-1]] = 0
        often = np.bincount(slot, minlength=1 << _SLOTS) >= min_count
        often[0] = False
        places = np.flatnonzero(often[slot])
        kinds, kind, counts = np.unique(pairs[places], return_inverse=True, return_counts=True)
        frequent = counts >= min_count
        if not frequent.any():
            break
        keep = frequent[kind]
        places, kind = places[keep], kind[keep]
        #: Lower is better: frequency first, then the pair, then text order by turns, so that runs of one symbol pair up.
        order = np.empty(len(kinds), dtype=np.int64)
        order[np.argsort(-counts, kind="stable")] = np.arange(len(kinds))
        worth = np.full(len(symbols) + 1, 1 << 62, dtype=np.int64)
        worth[places] = 2 * order[kind] + (places & 1)
        here = worth[places]
        chosen = (here < worth[places - 1]) & (here < worth[places + 1])
        places, kind = places[chosen], kind[chosen]
        used, number = np.unique(kind, return_inverse=True)
        symbols[places] = first_rule + n_rules + number
        closes[places] = closes[places + 1]
        stays = np.ones(len(symbols), dtype=bool)
        stays[places + 1] = False
        symbols, closes = symbols[stays], closes[stays]
        rules.append(np.stack([kinds[used] >> 32, kinds[used] & 0xFFFFFFFF], axis=1))
        n_rules += len(used)
    return symbols.astype("<u4"), np.concatenate([[0], np.flatnonzero(closes) + 1]), np.concatenate(rules).astype("<u4")


class Grammar:
    """Expands symbols back to ids. ``lengths`` says how many ids each rule stands for."""

    def __init__(self, rules: np.ndarray, first_rule: int):
        self.first_rule = first_rule
        expansions: list[np.ndarray] = []
        for pair in rules.tolist():
            expansions.append(np.concatenate([expansions[s - first_rule] if s >= first_rule else np.array([s], dtype="<u4") for s in pair]))
        self.lengths = np.array([len(e) for e in expansions], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.ids = np.concatenate([np.zeros(0, "<u4"), *expansions])

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        rule = symbols.astype(np.int64) - self.first_rule
        long = rule >= 0
        lengths = np.ones(len(symbols), dtype=np.int64)
        lengths[long] = self.lengths[rule[long]]
        at = np.cumsum(lengths) - lengths
        out = np.empty(int(lengths.sum()), dtype="<u4")
        out[at[~long]] = symbols[~long]
        out[expand(at[long], lengths[long])] = self.ids[expand(self.starts[rule[long]], lengths[long])]
        return out
