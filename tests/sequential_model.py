"""A brute-force, object-by-object model of the consolidation, in plain Python.

It applies each landed object to a dict of rows exactly as the merge policies read:
reduce the object, merge it, move on.  It is slow and single-threaded on purpose; the
tests compare the one-plan Spark fold against it on small tables.
"""

from __future__ import annotations

import math
import re
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq

TARGET = [
    "MatchId", "BetType", "HomeId", "AwayId", "HtHomeScore", "HtAwayScore", "FinalHomeScore",
    "FinalAwayScore", "EventDate", "KickOffTime", "LeagueId", "SportId", "FirstOddsId", "LastOddsId",
    "FirstOdds1", "LastOdds1", "FirstOdds2", "LastOdds2", "FirstCom1", "FirstCom2", "FirstComx",
    "LastCom1", "LastCom2", "LastComx", "Winlost_SGD", "TurnOver_SGD", "ModifiedOn",
]
OLDEST = {"FirstOddsId", "FirstOdds1", "FirstOdds2", "FirstCom1", "FirstCom2", "FirstComx"}
SPORTS = {1, 2, 5, 8, 9, 10, 15}
STATUSES = {"WON", "LOSE", "DRAW"}
PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
MATCH_OUT = [
    ("homeId", "HomeId"), ("awayId", "AwayId"), ("matchId", "MatchId"), ("eventDate", "EventDate"),
    ("kickOffTime", "KickOffTime"), ("finalHomeScore", "FinalHomeScore"), ("finalAwayScore", "FinalAwayScore"),
    ("htHomeScore", "HtHomeScore"), ("htAwayScore", "HtAwayScore"), ("leagueId", "LeagueId"), ("sportId", "SportId"),
]


def none(v):
    """pandas missing values (None, NaN in object/int columns, NaT) to None; floats keep NaN."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    return v


def records(df: pd.DataFrame) -> list[dict]:
    out = []
    for rec in df.to_dict("records"):
        out.append({k: none(v) for k, v in rec.items()})
    return out


def num(v) -> float:
    if v is None:
        return 0.0
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, str):
        return float(v)
    return float(v)


def eq3(a, b):
    if a is None or b is None:
        return None
    return a == b


def and3(*xs):
    if any(x is False for x in xs):
        return False
    if any(x is None for x in xs):
        return None
    return True


def not3(x):
    return None if x is None else (not x)


def bets_delta(rows: list[dict]):
    """Totals per match of one bets object, or None when the object is rejected."""
    kept = [r for r in rows if r["SportId"] in SPORTS and r["Status"] in STATUSES]
    if any(r["Winlost"] is not None and not PLAIN.match(r["Winlost"]) for r in kept):
        return None
    out: dict = {}
    for r in kept:
        stake, rate, win = num(r["Actual_Stake"]), num(r["ActualRate"]), num(r["Winlost"])
        t, w = out.get(r["MatchId"], (0.0, 0.0))
        out[r["MatchId"]] = (t + stake * rate, w + (stake - win) * rate)
    return out


def _lowest_key(v):
    return (0,) if v is None else (1, v)


def match_delta(rows: list[dict]) -> dict:
    kept = [r for r in rows if r["sportId"] in SPORTS]
    best: dict = {}
    for r in kept:
        key = (_lowest_key(r["modifiedOn"]),) + tuple(_lowest_key(r[f]) for f, _ in MATCH_OUT)
        k = r["matchId"]
        if k not in best or key > best[k][0]:
            best[k] = (key, r)
    return {k: {t: r[f] for f, t in MATCH_OUT} for k, (_, r) in best.items()}


def kept_tick(r) -> bool:
    p = 0.01
    t5 = and3(eq3(r["betType"], 5), eq3(r["com1"], p), eq3(r["comX"], p), eq3(r["com2"], p))
    t11 = and3(eq3(r["betType"], 11), eq3(r["odds1"], p), eq3(r["odds2"], p))
    market = None if r["betType"] is None else r["betType"] in (5, 11)
    return and3(market, not3(t5), not3(t11)) is True


def odds_delta(rows: list[dict]) -> dict:
    groups: dict = {}
    for r in rows:
        if kept_tick(r):
            groups.setdefault(r["matchId"], []).append(r)
    out = {}
    for k, ticks in groups.items():
        ticks.sort(key=lambda r: (_lowest_key(r["modifiedOn"]), _lowest_key(r["oddsId"])))
        pre = [t for t in ticks if t["liveIndicator"] is False]
        live = [t for t in ticks if t["liveIndicator"] is True]
        first = pre[0] if pre else None
        last = live[-1] if live else None

        def price(t, f):
            return 0.0 if t is None or t[f] is None else t[f]

        mods = [t["modifiedOn"] for t in ticks if t["modifiedOn"] is not None]
        out[k] = {
            "BetType": ticks[0]["betType"],
            "FirstOddsId": first["oddsId"] if first else None,
            "LastOddsId": last["oddsId"] if last else None,
            "FirstOdds1": price(first, "odds1"), "LastOdds1": price(last, "odds1"),
            "FirstOdds2": price(first, "odds2"), "LastOdds2": price(last, "odds2"),
            "FirstCom1": price(first, "com1"), "FirstCom2": price(first, "com2"), "FirstComx": price(first, "comX"),
            "LastCom1": price(last, "com1"), "LastCom2": price(last, "com2"), "LastComx": price(last, "comX"),
            "ModifiedOn": max(mods) if mods else None,
        }
    return out


def empty_row(key) -> dict:
    row = {c: None for c in TARGET}
    row["MatchId"] = key
    return row


def apply_bets(state: dict, delta: dict) -> None:
    """``state`` holds a list of rows per match: one, or several until an odds object comes."""
    for k, rows in state.items():
        t, w = delta.get(k, (0.0, 0.0))
        for row in rows:
            row["TurnOver_SGD"] = (row["TurnOver_SGD"] or 0.0) + t
            row["Winlost_SGD"] = (row["Winlost_SGD"] or 0.0) + w
    for k, (t, w) in delta.items():
        if k is None or k in state:
            continue
        row = empty_row(k)
        row["TurnOver_SGD"], row["Winlost_SGD"] = t, w
        state[k] = [row]


def apply_match(state: dict, delta: dict) -> None:
    for k, d in delta.items():
        if k is None:
            continue
        for row in state.setdefault(k, [empty_row(k)]):
            for c, v in d.items():
                if c != "MatchId" and v is not None:
                    row[c] = v


def apply_odds(state: dict, delta: dict) -> None:
    """Stack stored rows and the delta row of each match: oldest or newest non-null value per column.

    Rows of a match are kept in their order at equal times, and the delta row comes last.
    """
    for k in {*state, *delta} - {None}:
        rows = [*state.get(k, []), *([empty_row(k) | delta[k]] if k in delta else [])]
        rows = sorted(rows, key=lambda r: _lowest_key(r["ModifiedOn"]))
        merged = empty_row(k)
        for c in TARGET:
            known = [r[c] for r in rows if r[c] is not None]
            if known:
                merged[c] = known[0] if c in OLDEST else known[-1]
        state[k] = [merged]


def route(key: str) -> str:
    if "/" not in key:
        return "fail"
    seg = key.split("/")[1]
    return seg if seg in ("bets", "odds", "match_result") else "other"


def load(path: str) -> list[dict]:
    """Rows of a Parquet file as dicts, nulls as None (NaN stays NaN)."""
    return pq.read_table(path).to_pylist()


def _by_file(rows: list[dict]) -> dict:
    out: dict = {}
    for r in rows:
        out.setdefault(r["file_key"], []).append(r)
    return out


def consolidate(base: list[dict], objects: list[dict], bets: list[dict], matches: list[dict],
                ticks: list[dict]) -> list[dict]:
    """Apply every feed object in order of landed_at, then file_key, to the base."""
    state: dict = {}
    for r in sorted(base, key=lambda r: [_lowest_key(r[c]) for c in TARGET]):
        if r["MatchId"] is not None:
            state.setdefault(r["MatchId"], []).append({c: r[c] for c in TARGET})
    by_file = {"bets": _by_file(bets), "match_result": _by_file(matches), "odds": _by_file(ticks)}
    for obj in sorted(objects, key=lambda o: (o["landed_at"], o["file_key"])):
        feed = route(obj["file_key"])
        if feed not in by_file:
            continue
        rows = by_file[feed].get(obj["file_key"], [])
        if feed == "bets":
            delta = bets_delta(rows)
            if delta is not None:
                apply_bets(state, delta)
        elif feed == "match_result":
            apply_match(state, match_delta(rows))
        else:
            apply_odds(state, odds_delta(rows))
    if any(len(rows) > 1 for rows in state.values()):
        apply_odds(state, {})
    return [state[k][0] for k in sorted(state)]


def same(a, b, rel=1e-9) -> bool:
    a, b = none(a), none(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b
