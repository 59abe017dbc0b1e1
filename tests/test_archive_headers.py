"""Tests that plain tar headers use the fast parsing path and give the same results as ``tarfile``."""

import gzip
import io
import tarfile
from datetime import date
from functools import partial

import pyarrow as pa
import pytest

from tests.support.builders import label, snapshot_path
from timepoint.sources.archives import _snapshots, _StrictTarInfo

DAY = date(2024, 4, 1)


def round_trip_archive(members, tar_format):
    buffer = io.BytesIO()
    with tarfile.open(
        fileobj=buffer, mode="w", format=tar_format, encoding="utf-8"
    ) as tar:
        for name, text in members:
            header = tarfile.TarInfo(name)
            header.size = len(text)
            tar.addfile(header, io.BytesIO(text.encode()))
    return list(
        _snapshots(
            partial(pa.BufferReader, gzip.compress(buffer.getvalue())), label(DAY)
        )
    )


@pytest.mark.parametrize(
    "layout", [tarfile.USTAR_FORMAT, tarfile.GNU_FORMAT, tarfile.PAX_FORMAT]
)
def test_short_and_long_names_round_trip_in_every_tar_format(layout):
    members = [
        (snapshot_path("交" * length, DAY, length), "x" * 256 * (length - 1))
        for length in (1, 2, 3, 30)
    ]
    assert round_trip_archive(members, layout) == members


def test_plain_headers_skip_full_decoding(monkeypatch):
    decoded_fields = []
    monkeypatch.setattr(
        tarfile,
        "nti",
        lambda field, original_nti=tarfile.nti: decoded_fields.append(field)
        or original_nti(field),
    )
    members = [(snapshot_path("A", DAY, number), "{}") for number in range(3)]
    assert (
        round_trip_archive(members, tarfile.USTAR_FORMAT) == members
        and not decoded_fields
    )


def test_header_parsing_matches_tarfile_after_bit_flip_at_any_offset():
    def parse_header(tar_info_cls, header):
        try:
            member = tar_info_cls.frombuf(header, "utf-8", "replace")
        except tarfile.HeaderError as exc:
            return type(exc)
        return member.name, member.size, member.type

    valid_header = tarfile.TarInfo(snapshot_path("A", DAY, 0)).tobuf(
        tarfile.USTAR_FORMAT, "utf-8"
    )
    for offset in range(len(valid_header)):
        # Deliberately corrupt the header by flipping one bit.
        corrupt_header = (
            valid_header[:offset]
            + bytes([valid_header[offset] ^ 1])
            + valid_header[offset + 1 :]
        )
        assert parse_header(_StrictTarInfo, corrupt_header) == parse_header(
            tarfile.TarInfo, corrupt_header
        )
