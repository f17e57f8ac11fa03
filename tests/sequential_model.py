"""A plain, one-request-at-a-time model of the inventory service, used as a test oracle."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import numpy as np

RATE = np.float32(0.1235567)
SHAPE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$")


def parse_time(text):
    if not isinstance(text, str) or not SHAPE.match(text):
        return None
    try:
        dt = datetime.strptime(text[:-1], "%Y-%m-%dT%H:%M:%S.%f").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    return int(dt.timestamp() * 1000 + 0.5) if dt.timestamp() >= 0 else int(round(dt.timestamp() * 1000))


def _obj(body):
    try:
        v = json.loads(body)
    except Exception:
        return None
    return v if isinstance(v, dict) else None


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def apply_sequentially(racks, gpus, requests, states=None):
    """racks: {id: [produced, hour]}, gpus: list of [id, rackId, produced, installedAt];
    requests: (seq, now_ms, endpoint, body) distinct by seq.  Returns outcomes by seq.

    ``states``, a list, receives (seq, rack id, produced, hour, its GPUs) of every stored rack and after each applied request.
    """
    racks = {k: list(v) for k, v in racks.items()}
    gpus = [list(g) for g in gpus]
    outcomes = {}

    def total(rid):
        return np.float32(sum(float(g[2]) for g in gpus if g[1] == rid))

    def note(seq, rid):
        if states is not None:
            states.append((seq, rid, float(racks[rid][0]), racks[rid][1], sum(g[1] == rid for g in gpus)))

    for rid in racks:
        note(None, rid)
    for seq, now, endpoint, body in sorted(requests):
        o = _obj(body)
        if endpoint == "/api/setup":
            if o is None or not isinstance(o.get("id"), str):
                outcomes[seq] = ("invalid_json", None, None)
                continue
            rid = o["id"]
            if rid not in racks:
                p = o.get("produced")
                racks[rid] = [np.float32(p) if _num(p) else np.float32(0), now]
            else:
                racks[rid] = [total(rid), now]
            outcomes[seq] = (None, rid, None)
            note(seq, rid)
        else:
            if o is None or not isinstance(o.get("rackId"), str):
                outcomes[seq] = ("invalid_json", None, None)
                continue
            rid = o["rackId"]
            at_text = o.get("installedAt")
            if not isinstance(at_text, str):
                at_text = "now"
            at = now if at_text == "now" else parse_time(at_text)
            if rid not in racks:
                outcomes[seq] = ("unknown_rack", rid, None)
                continue
            if at is None:
                outcomes[seq] = ("bad_time", rid, None)
                continue
            hour = racks[rid][1]
            if at < hour:
                outcomes[seq] = ("before_rack_time", rid, None)
                continue
            p = o.get("produced")
            p = np.float32(p) if _num(p) else np.float32(0)
            if p == 0:
                p = np.float32(RATE * np.float32((at - hour) // 3_600_000 + 1))
            mine = [g for g in gpus if g[1] == rid]
            suffixes = [int(g[0][len(rid) + 5:]) for g in mine
                        if g[0].startswith(rid + "-gpu-") and g[0][len(rid) + 5:].isdigit()]
            n = max(len(mine), max(suffixes) + 1 if suffixes else 0)
            gid = f"{rid}-gpu-{n}"
            gpus.append([gid, rid, p, at])
            racks[rid] = [total(rid), hour]
            outcomes[seq] = (None, rid, gid)
            note(seq, rid)
    return racks, gpus, outcomes
