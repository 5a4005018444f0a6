"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored as one Arrow table of arcs.

Each arc consumes one byte and emits token ids. An id is emitted as soon as it is common to all words on the
path, so the remaining output depends only on the word's suffix. Equivalent states are merged, which lets
words share suffixes as well as prefixes.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from lakelayers.llm import arrays

# _END labels the end-of-word arc, which leads to state 0. An arc's key is state * _LABELS + label.
_END, _LABELS = 256, 257

type _Arc = tuple[int, tuple[int, ...], int]
type _Entry = tuple[bytes, tuple[int, ...]]


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a lexicon of short words and their token ids into a serialized transducer."""
    registry: dict[tuple[_Arc, ...], int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, emitted: int) -> int:
        arcs = []
        for label, group in groupby(
            entries, lambda entry: entry[0][depth] if depth < len(entry[0]) else _END
        ):
            group = list(group)
            prefix = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            arcs.append(
                (
                    label,
                    prefix[emitted:],
                    0 if label == _END else build_state(group, depth + 1, len(prefix)),
                )
            )
        return registry.setdefault(tuple(arcs), len(registry))

    build_state(sorted((word, tuple(ids)) for word, ids in lexicon.items()), 0, 0)
    keys, outputs, targets = [], [], []
    for arcs, state in registry.items():
        for label, output, target in sorted(arcs):
            keys.append(state * _LABELS + label)
            outputs.append(output)
            targets.append(target)
    schema = pa.schema(
        {"key": pa.int64(), "output": pa.list_(pa.int32()), "target": pa.int32()}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, schema) as writer:
        writer.write_batch(pa.record_batch([keys, outputs, targets], schema=schema))
    return sink.getvalue().to_pybytes()


class Transducer:
    """A memory-mapped transducer file. Workers on the same machine share its pages without deserializing it."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._outputs = arcs["output"]
        self._targets = arcs["target"].to_numpy()

    @property
    def states(self) -> int:
        """The number of states. The last one is the start state."""
        return int(self._keys[-1]) // _LABELS + 1 if len(self._keys) else 1

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of accepted words and their token id lists. Traversal is vectorized across words."""
        data, offsets = arrays.unpack_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END)
        steps = np.diff(offsets) + 1
        traversed_arcs = np.full(len(labels), -1, np.int64)
        positions = arrays.lengths_to_offsets(steps)[:-1]
        states = np.full(len(positions), self.states - 1)
        while len(positions) and len(self._keys):
            keys = states * _LABELS + labels[positions]
            arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            has_arc = self._keys[arcs] == keys
            traversed_arcs[positions[has_arc]] = arcs[has_arc]
            active = has_arc & (labels[positions] != _END)
            positions = positions[active] + 1
            states = self._targets[arcs[active]].astype(np.int64)
        accepted = traversed_arcs[np.cumsum(steps) - 1] >= 0
        paths = traversed_arcs[np.repeat(accepted, steps)]
        return accepted, arrays.concat_selected_lists(
            self._outputs, paths, arrays.lengths_to_offsets(steps[accepted])
        )
