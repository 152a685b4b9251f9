"""Builds small dBASE III files for tests and decodes them record by record."""

import struct


def make_dbf(fields, records, deleted=(), version=3):
    """fields: [(name, type, length)]; records: list of tuples of str values."""
    rec_len = 1 + sum(f[2] for f in fields)
    header_len = 32 + 32 * len(fields) + 1
    out = bytearray(struct.pack("<BBBBIHH20x", version, 126, 1, 1, len(records), header_len, rec_len))
    for name, typ, length in fields:
        out += struct.pack("<11sc4xBB14x", name.encode("ascii"), typ.encode("ascii"), length, 0)
    out += b"\x0d"
    for i, rec in enumerate(records):
        out += b"*" if i in deleted else b" "
        for (name, typ, length), value in zip(fields, rec):
            raw = value.encode("latin-1")
            raw = raw.rjust(length) if typ == "N" else raw.ljust(length)
            out += raw[:length]
    out += b"\x1a"
    return bytes(out)


def decode_dbf(data):
    """Plain record-by-record decoder: (field names, live records as dicts of text)."""
    n, hl, rl = struct.unpack("<IHH", data[4:12])
    fields, pos, off = [], 32, 1
    while data[pos] != 0x0D:
        d = data[pos:pos + 32]
        fields.append((d[:11].split(b"\0")[0].decode().lower(), chr(d[11]), off, d[16]))
        off += d[16]
        pos += 32
    rows = []
    for i in range(n):
        rec = data[hl + i * rl: hl + (i + 1) * rl]
        if rec[:1] != b" ":
            continue
        rows.append({name: rec[o:o + ln].decode("latin-1") for name, t, o, ln in fields} | {"_types": {
            name: t for name, t, _, _ in fields}})
    return rows
