"""Match URL allow and block rules with a single bit-parallel automaton (Shift-And; Baeza-Yates and Gonnet, 1992).

Each glob occupies a bit range in a state vector of 64-bit words: a start bit plus one bit per character. Each input
byte shifts the state by one and masks it with the positions that accept that byte; the bit before a ``*`` also
stays set. All globs are evaluated together, vectorized over a batch of URLs. Filtering is a row-wise map, so
hosts with many pages cause no skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallow.llm.arrays import to_ragged_bytes, map_texts
from fallow.llm.urls import url_host, url_path

ALLOW, BLOCK = "allow", "block"

# Every task receives 64 bytes of masks per state, so this caps the masks at 64 MB.
MAX_STATES = 1 << 20

_STATE_WORDS_PER_BLOCK = 1 << 16
# Break-even point: one vectorized step costs about as much as stepping this many texts individually.
_SMALL_BATCH_SIZE = 16
_ESCAPE, _ANY_RUN, _ANY_CHARACTER, _SLASH = b"\\*?/"
_ALL_BYTES = np.arange(256)
_CONTINUATIONS = np.arange(0x80, 0xC0)


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns a verdict to URLs whose concatenated host and path fully match any of its globs.

    In a glob, ``*`` matches any sequence of characters, ``?`` matches one character, and a backslash escapes the next
    character. Before the glob's first slash, wildcards match only within the host and matching is case-insensitive.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]
    priority: int = 0


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Build a rule for the ``path`` prefix on a host and all its subdomains. Longer rules have higher priority."""
    if not path.startswith("/"):
        raise ValueError(f"a path starts with a slash, unlike {path!r}")
    name = host + path
    escaped = "".join(f"\\{char}" if char in "\\*?" else char for char in name)
    return UrlRule(name, verdict, (f"{escaped}*", f"*.{escaped}*"), priority=len(name))


def host_word_rule(verdict: str, word: str) -> UrlRule:
    """Build a rule for hosts that contain ``word``, delimited by dots or hyphens, before their last label."""
    hosts = [
        f"{prefix}{word}{suffix}"
        for prefix in ("", "*.", "*-")
        for suffix in (".*", "-*")
    ]
    return UrlRule(
        f"host word {word}",
        verdict,
        tuple(host + path for host in hosts for path in ("", "/*")),
    )


def _as_integer(words: np.ndarray) -> int:
    return int.from_bytes(words.astype("<u8").tobytes(), "little")


class GlobAutomaton:
    """Shift-And automaton that finds the first matching glob for each text."""

    def __init__(self, globs: Sequence[str]) -> None:
        num_states = sum(len(glob.encode()) + 1 for glob in globs)
        if num_states > MAX_STATES:
            raise ValueError(
                f"the globs have {num_states} states, and one automaton holds {MAX_STATES}"
            )
        num_words = num_states // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._initial, self._accepting = np.zeros((2, num_words), np.uint64)
        last_states = [-1]
        for glob in globs:
            last_states.append(self._add_glob(glob.encode(), last_states[-1] + 1))
        self._last_states = np.array(last_states[1:], np.int64)

    def _add_glob(self, glob: bytes, state: int) -> int:
        """Compile a glob into the masks starting at ``state``, and return its accepting state."""

        def set_state_bit(masks: np.ndarray, *rows: np.ndarray | int) -> None:
            masks[*rows, state // 64] |= np.uint64(1 << state % 64)

        set_state_bit(self._initial)
        in_host, symbols = True, iter(glob)
        for symbol in symbols:
            wildcard_bytes = np.delete(_ALL_BYTES, _SLASH) if in_host else _ALL_BYTES
            if symbol == _ANY_RUN:
                set_state_bit(self._stay, wildcard_bytes)
                continue
            state += 1
            if symbol == _ANY_CHARACTER:
                set_state_bit(self._enter, np.setdiff1d(wildcard_bytes, _CONTINUATIONS))
                set_state_bit(self._stay, _CONTINUATIONS)
            else:
                literal = next(symbols, _ESCAPE) if symbol == _ESCAPE else symbol
                set_state_bit(
                    self._enter, bytes([literal]).lower()[0] if in_host else literal
                )
                in_host &= literal != _SLASH
        set_state_bit(self._accepting)
        return state

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each text, or the number of globs if none matches."""
        data, offsets = to_ragged_bytes(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int64)
        batch_size = max(_STATE_WORDS_PER_BLOCK // len(self._initial), 1)
        for start in range(0, len(texts), batch_size):
            batch = longest_first[start : start + batch_size]
            matches[batch] = self._first_accepted(
                self._run(data, offsets[batch], lengths[batch])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the final state of each text as an array indexed by ``[text, word]``.

        Texts must be sorted longest first. Steps are vectorized until few texts remain, which then finish individually.
        """
        states = np.tile(self._initial, (len(starts), 1))
        batch_steps = lengths[_SMALL_BATCH_SIZE:].max(initial=0)
        for pos, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(batch_steps))
        ):
            state = states[:num_active]
            byte = data[starts[:num_active] + pos]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            states[:num_active] = (shifted & self._enter[byte]) | (
                state & self._stay[byte]
            )
        for i in np.flatnonzero(lengths > batch_steps):
            states[i] = self._finish(
                states[i], data[starts[i] :][batch_steps : lengths[i]].tobytes()
            )
        return states

    def _finish(self, state: np.ndarray, remaining: bytes) -> np.ndarray:
        """Return the state after the remaining bytes of one text, processing the state words as a single integer."""
        masks = {
            byte: (_as_integer(self._enter[byte]), _as_integer(self._stay[byte]))
            for byte in set(remaining)
        }
        bits = _as_integer(state)
        for enter_mask, stay_mask in map(masks.get, remaining):
            bits = ((bits << 1) & enter_mask) | (bits & stay_mask)
        return np.frombuffer(bits.to_bytes(state.nbytes, "little"), "<u8")

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accepting
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits != 0,
            np.searchsorted(self._last_states, lowest_set_bit),
            len(self._last_states),
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and its ``verdict``, replacing any columns with those names.

    The highest-priority matching rule applies, with ties broken by list order. If no rule matches, the rule is null
    and the verdict is ``default``. A null URL, or one without ``://``, has an empty host and path, and long URLs are
    never truncated. Duplicate rows are preserved, other columns pass through unchanged (including nulls), and
    empty input produces empty output.
    """
    globs = [
        (glob, rule)
        for rule in sorted(rules, key=lambda rule: -rule.priority)
        for glob in rule.globs
    ]
    automaton = GlobAutomaton([glob for glob, _ in globs])
    decision_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
    decisions = pa.array(
        [*((rule.name, rule.verdict) for _, rule in globs), (None, default)],
        decision_type,
    )

    def evaluate_rules(host_paths: pa.Array) -> pa.Array:
        return decisions.take(automaton.first_match(host_paths))

    parsed_df = pages.withColumns(
        {"host": url_host(url_col), "path": url_path(url_col)}
    ).drop("rule", "verdict")
    decision = map_texts(
        evaluate_rules, F.concat("host", "path"), "rule string, verdict string"
    )
    return parsed_df.select(
        F.struct("*").alias("row"), decision.alias("decision")
    ).select("row.*", "decision.*")
