"""A large CSV file gives the same records wherever it is cut into parts."""

from __future__ import annotations

import tempfile

import pyarrow as pa
from petmart.sources import huge_csv

# made-up export text for the test: line breaks, commas and doubled quotes in quoted fields, unclosed quotes, empty lines
BODY = ('h\n1,"a\nb,""c"",\n\n""\n",x\r\n\r\n2,"open,y\n3,"","é\n"\n\n4,"bad"x,"p\nq"\n"5\n",z\n6,"""\n""",\n7,"end\n8,"ok\n",last\n9,"')


def in_parts(lines: list[str], cuts: list[int]) -> list[tuple]:
    """What the parts between ``cuts``, which are numbers of lines, give together."""
    edges = [0, *cuts, len(lines)]
    texts = {i: "".join(f"{line}\n" for line in lines[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))}
    starts = huge_csv.plan([(i, *huge_csv.describe(t)) for i, t in texts.items()])
    whole, pieces = {}, {}
    for i, text in texts.items():
        for number, record, fields, unclosed in huge_csv.split_part(text, starts[i]):
            if fields is None:
                pieces[number] = pieces.get(number, "") + record
            else:
                whole[number] = (record, fields, unclosed)
    joined = {number: huge_csv.join_pieces(text) for number, text in pieces.items()}
    assert not set(whole) & set(joined)
    return [r for _, r in sorted((whole | joined).items())]


def test_a_block_is_worked_on_in_small_parts(monkeypatch):
    monkeypatch.setattr(huge_csv, "PART_CHARS", 8)
    lines = BODY.split("\n")
    block = sum(len(f"{line}\n".encode()) for line in lines[:12])  # where the second block of the file begins
    places = [0] * 13 + [block] * (len(lines) - 13)  # a line that begins there still belongs to the first block
    for rows in (1, 5, len(lines)):
        batches = [pa.RecordBatch.from_arrays([pa.array(lines[i:i + rows]), pa.array(places[i:i + rows])], names=["line", "part"])
                   for i in range(0, len(lines), rows)]
        parts = list(huge_csv.part_texts(batches))
        assert max(len(text) for _, text in parts) < 8 + 1 + max(map(len, lines))
        assert len({part for part, _ in parts}) == len(parts) > 5 and parts == sorted(parts)
        assert "".join(text for _, text in parts) == "\n".join(lines[1:]) + "\n"
