"""SEG-Y test file builder and a minimal reference parser for computing expected results."""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

_STRUCT_FORMATS = {1: "I", 2: "i", 3: "h", 5: "f", 8: "b"}
_TRACE_HEADER = ">4x2i24xi32x2i36xh70x2i44x"


def build_segy_file(
    format_code: int,
    traces: Sequence[Sequence[float]],
    text: bytes = b"",
    per_gather: int = 2,
    samples: int | None = None,
) -> bytes:
    """Serialize traces as a SEG-Y file. Pass IBM floats as raw 32-bit words."""
    samples = len(traces[0]) if samples is None else samples
    header = struct.pack(
        ">3i7h", -7, 2**31 - 1, 3, per_gather, 0, 4, -4, samples, 9, format_code
    )
    content = text.ljust(3200, b"\x40") + header.ljust(400, b"\0")
    for trace_no, values in enumerate(traces):
        content += struct.pack(
            _TRACE_HEADER, trace_no, trace_no // 2, -1, -(2**31), 5, -6, 7, 8
        )
        content += struct.pack(
            f">{len(values)}{_STRUCT_FORMATS.get(format_code, 'i')}", *values
        )
    return content


def _decode_ibm_float(word: int) -> float:
    magnitude = (word & 0xFFFFFF) * Fraction(16) ** ((word >> 24 & 0x7F) - 70)
    return float(-magnitude if word >> 31 else magnitude)


def expected_catalog_row(name: str, content: bytes) -> tuple:
    """Return the expected catalog row for a file, excluding the text header."""
    if len(content) < 3600:
        return name, len(content), "short", *[None] * 12
    fields = struct.unpack_from(">3i7h", content, 3200)
    num_samples = fields[7]
    format_code = fields[9]
    traces_per_gather = fields[3] + fields[4]
    if format_code not in _STRUCT_FORMATS or num_samples < 1:
        status = "bad_samples" if format_code in _STRUCT_FORMATS else "bad_format"
        return name, len(content), status, *fields, None, None
    num_traces, remainder = divmod(
        len(content) - 3600,
        240 + num_samples * struct.calcsize(_STRUCT_FORMATS[format_code]),
    )
    num_gathers = num_traces // traces_per_gather if traces_per_gather > 0 else None
    return (
        name,
        len(content),
        "truncated" if remainder else "ok",
        *fields,
        num_traces,
        num_gathers,
    )


def expected_trace_rows(files: Mapping[str, bytes]) -> Iterator[tuple]:
    for name, content in files.items():
        _, _, status, *_, num_samples, _, format_code, _, _ = expected_catalog_row(
            name, content
        )
        if status == "ok":
            trace_format = f"{_TRACE_HEADER}{num_samples}{_STRUCT_FORMATS[format_code]}"
            for trace_no, values in enumerate(
                struct.iter_unpack(trace_format, content[3600:])
            ):
                decode = _decode_ibm_float if format_code == 1 else float
                yield name, trace_no, *values[:8], [
                    decode(value) for value in values[8:]
                ]


def expected_gather_rows(files: Mapping[str, bytes]) -> Iterator[tuple]:
    gathers = defaultdict(list)
    for trace in expected_trace_rows(files):
        gathers[trace[0], trace[3]].append(trace[-1])
    for gather_key, traces in gathers.items():
        finite = [
            abs(value) for trace in traces for value in trace if math.isfinite(value)
        ]
        num_dead_traces = sum(all(value == 0 for value in trace) for trace in traces)
        rms = (
            math.sqrt(math.fsum(value**2 for value in finite) / len(finite))
            if finite
            else None
        )
        yield *gather_key, len(traces), num_dead_traces, rms, max(finite, default=None)
