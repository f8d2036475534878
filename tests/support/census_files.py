"""Codebook and shapefile writers for round-trip tests. All data is synthetic."""

import struct
from itertools import accumulate

DBF_FIELD_WIDTHS = {"CNTRY_NAME": 12, "ENUTS2": 6, "REGION_NM": 20}


def variable(
    name: str,
    start: int,
    width: int,
    format_type: str = "numeric",
    attributes: str = "",
    inner: str = "",
) -> str:
    location = (
        f'<location StartPos="{start}" EndPos="{start + width - 1}" width="{width}"/>'
    )
    return f'<var name="{name}" {attributes}>{location}{inner}<varFormat type="{format_type}"/></var>'


def codebook(*variables: str, study: str = "", structure: str = "rectangular") -> bytes:
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n<codeBook xmlns="ddi:codebook:2_5">'
        f'<stdyDscr>{study}</stdyDscr><fileDscr><fileTxt><fileStrc type="{structure}"/></fileTxt></fileDscr>'
        f"<dataDscr>{''.join(variables)}</dataDscr></codeBook>"
    ).encode()


def make_square_ring(
    x: float, y: float, side: float = 1.0
) -> list[tuple[float, float]]:
    return [(x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)]


def shp(shapes: list[list | None], shape_type: int = 5) -> bytes:
    """Build a .shp main file. Each shape is a list of rings, or None for a null shape."""
    body = b""
    for record_no, rings in enumerate(shapes, start=1):
        if rings is None:
            content = struct.pack("<i", 0)
        else:
            ring_offsets = list(accumulate(map(len, rings), initial=0))
            content = struct.pack(
                f"<i32x2i{len(rings)}i",
                shape_type,
                len(rings),
                ring_offsets[-1],
                *ring_offsets[:-1],
            )
            content += b"".join(
                struct.pack("<2d", *point) for ring in rings for point in ring
            )
        body += struct.pack(">2i", record_no, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, shape_type)
        + body
    )


def shx(shapes: list[list | None]) -> bytes:
    """Build the .shx index for a .shp file containing the same shapes."""
    sizes_in_words = [(len(shp([rings])) - 100) // 2 for rings in shapes]
    body = b"".join(
        struct.pack(">2i", offset, size - 4)
        for offset, size in zip(accumulate(sizes_in_words, initial=50), sizes_in_words)
    )
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, 5)
        + body
    )


def dbf(
    records: list[tuple[str, str, str]],
    deleted: tuple[int, ...] = (),
    encoding: str = "utf-8",
) -> bytes:
    """Build a .dbf attribute file. `deleted` lists the 1-based record numbers to mark as deleted."""
    header = struct.pack(
        "<4BIHH20x",
        3,
        100,
        1,
        1,
        len(records),
        33 + 32 * len(DBF_FIELD_WIDTHS),
        1 + sum(DBF_FIELD_WIDTHS.values()),
    )
    header += b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"C", width)
        for name, width in DBF_FIELD_WIDTHS.items()
    )
    body = b"".join(
        (b"*" if record_no in deleted else b" ")
        + b"".join(
            text.encode(encoding).ljust(width)
            for text, width in zip(record, DBF_FIELD_WIDTHS.values())
        )
        for record_no, record in enumerate(records, start=1)
    )
    return header + b"\r" + body + b"\x1a"
