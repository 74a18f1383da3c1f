"""A small protobuf wire-format reader, independent of the protobuf runtime, for cross-checks."""

from __future__ import annotations


class WireError(ValueError):
    pass


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = value = 0
    while True:
        if pos >= len(buf):
            raise WireError("truncated varint")
        b = buf[pos]
        pos += 1
        value |= (b & 0x7F) << shift
        if not b & 0x80:
            return value, pos
        shift += 7
        if shift > 63:
            raise WireError("varint too long")


def fields(buf: bytes) -> list[tuple[int, int, object]]:
    """All (number, wire type, raw value) entries of one message, in order."""
    out, pos = [], 0
    while pos < len(buf):
        key, pos = _varint(buf, pos)
        number, wtype = key >> 3, key & 7
        if number == 0:
            raise WireError("field number 0")
        if wtype == 0:
            value, pos = _varint(buf, pos)
        elif wtype == 1:
            value, pos = buf[pos:pos + 8], pos + 8
        elif wtype == 2:
            size, pos = _varint(buf, pos)
            value, pos = buf[pos:pos + size], pos + size
        elif wtype == 5:
            value, pos = buf[pos:pos + 4], pos + 4
        else:
            raise WireError(f"wire type {wtype}")
        if pos > len(buf):
            raise WireError("truncated field")
        out.append((number, wtype, value))
    return out


def _int32(v: int) -> int:
    v &= (1 << 64) - 1
    v = v - (1 << 64) if v >= 1 << 63 else v
    v &= (1 << 32) - 1
    return v - (1 << 32) if v >= 1 << 31 else v


def read(buf: bytes, spec: list[tuple], messages: dict, enums: dict) -> dict:
    """Decode ``buf`` by a field spec ``(name, kind, number[, 'repeated'])``; proto2 defaults."""
    by_number = {f[2]: f for f in spec}
    out: dict = {}
    for f in spec:
        name, kind, repeated = f[0], f[1], len(f) > 3
        if repeated:
            out[name] = []
        elif kind == "string":
            out[name] = ""
        elif kind in messages:
            out[name] = None
        elif kind in enums:
            out[name] = enums[kind][0][1]
        else:
            out[name] = 0
    for number, wtype, value in fields(buf):
        f = by_number.get(number)
        if f is None:
            continue
        name, kind, repeated = f[0], f[1], len(f) > 3
        if kind == "string":
            if wtype != 2:
                continue
            text = value.decode("utf-8")
            out[name] = out[name] + [text] if repeated else text
        elif kind in messages:
            if wtype != 2:
                continue
            sub = read(value, messages[kind], messages, enums)
            if repeated:
                out[name].append(sub)
            else:
                out[name] = sub
        else:
            if wtype == 2 and repeated:
                nums, pos = [], 0
                while pos < len(value):
                    n, pos = _varint(value, pos)
                    nums.append(_int32(n))
            elif wtype == 0:
                nums = [_int32(value)]
            else:
                continue
            if kind in enums:
                known = {num for _, num in enums[kind]}
                nums = [n for n in nums if n in known]
                if not nums:
                    continue
            if repeated:
                out[name].extend(nums)
            else:
                out[name] = nums[-1]
    for f in spec:
        if f[1] in messages and len(f) <= 3 and out[f[0]] is None:
            out[f[0]] = read(b"", messages[f[1]], messages, enums)
    return out
