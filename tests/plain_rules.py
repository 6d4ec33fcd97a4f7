"""A plain-Python statement of the core tables, row by row, used to check
the Spark jobs on the landing tables. It is slow and single-machine on
purpose: every rule is written the obvious way.

Workbook and page decoding reuse the library's per-file decoders, which
have their own round-trip tests; everything after decoding is restated.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_CEILING, ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from urllib.parse import urlparse

import pyarrow.parquet as pq

from quotaflow.sources import html_tables
from quotaflow.sources.workbooks import sheet_rows

ZS = "".join(chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Zs")
TIERS = {"DPR RI": "dcs_dpr", "DPRD PROVINSI": "dcs_dprprov", "DPRD KABUPATEN/KOTA": "dcs_dprdkabko"}
PREFIX = {"dcs_dpr": "dcs_dpr", "dcs_dprprov": "dcs_dprprov", "dcs_dprdkabko": "dcs_dprd"}
FOOTER = re.compile(r"Menampilkan 1 sampai (\d+) dari \1 entri")


def first_table(html):
    """(column names, data rows) of a page's first table, or None."""
    headers, rows = html_tables.first_table(html) or (None, [])
    if headers is None:
        return None
    numbers = [(i, h.name, h.repeated + i - h.start) for h in headers for i in range(h.start, h.end)]
    names = [str(i) if name is None else f"{name}.{n}" if n else name for i, name, n in numbers]
    return names, [[html_tables.value_at(row, i) for i in range(len(names))] for row in rows]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


# --- workbooks -------------------------------------------------------------

def sheet_records(files: list[dict]) -> list[tuple[str, int, dict]]:
    """(path, row_number, {header: value}) of every data row with a cell."""
    out = []
    for f in files:
        header = None
        for number, cells in sheet_rows(f["content"]):
            if header is None:
                header = (number, {})
                for index in sorted(cells):
                    header[1].setdefault(cells[index], index)
                continue
            if not cells:
                continue
            named = {name: cells.get(index) for name, index in header[1].items()}
            out.append((f["path"], number - header[0], named))
    return out


def district_catalog(data_dir: str) -> list[tuple]:
    rows = sheet_records(table(data_dir, "code_workbooks"))
    pairs = {(r.get("kode dapil"), r.get("jenis dapil")) for _, _, r in rows}
    return [(code, tier, TIERS.get(tier)) for code, tier in pairs]


def district_requests(data_dir: str) -> list[tuple]:
    ids = {f"{PREFIX[e]}/{e}?kode_dapil={code or ''}" for code, tier, e in district_catalog(data_dir) if e}
    return [(i,) for i in ids]


# --- seats -----------------------------------------------------------------

def seat_allocations(data_dir: str) -> list[tuple]:
    out = []
    for page in table(data_dir, "seat_pages"):
        path = urlparse(page["url"]).path
        tier = "DPRD PROVINSI" if path.endswith("Dapil_dpr_prov") else "DPR RI" if path.endswith("Dapil_dpr") else None
        if tier is None:
            continue
        found = first_table(page["html"])
        if found is None:
            continue
        names, rows = found
        folded = [n.casefold() for n in names]
        if "dapil" not in folded or "jumlah kursi" not in folded:
            continue
        d, s = folded.index("dapil"), folded.index("jumlah kursi")
        for row in rows:
            if row[s] is not None:
                out.append((tier, row[d], int(row[s])))
    for _, _, r in sheet_records(table(data_dir, "seat_workbooks")):
        province = r.get("PROVINSI")
        if province is None or FOOTER.fullmatch(province):
            continue
        area = r.get("KABUPATEN/KOTA")
        base = re.sub(r"KAB. |KOTA ", "", area.strip(ZS), count=1, flags=re.S) if area is not None else None
        for n in range(1, 10):
            value = r.get(f"Alokasi Kursi Dapil {n}")
            if value is not None:
                out.append(("DPRD KABUPATEN/KOTA", None if base is None else f"{base} {n}", int(value)))
    return out


# --- responses -------------------------------------------------------------

class _Nodes(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes, self.open = [], False

    def handle_data(self, data):
        if data:
            if self.open:
                self.nodes[-1] += data
            else:
                self.nodes.append(data)
            self.open = True

    def handle_starttag(self, *a):
        self.open = False

    handle_endtag = handle_startendtag = handle_comment = handle_decl = handle_pi = handle_starttag


def nodes(fragment: str) -> list[str]:
    p = _Nodes()
    p.feed(fragment)
    p.close()
    return p.nodes


def decode(status, body):
    """The data rows of a usable response, else None."""
    if status != 200 or body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    if not isinstance(value, dict) or not isinstance(value.get("data"), list):
        return None
    data = value["data"]
    if any(not isinstance(r, list) or len(r) == 0 for r in data):
        return None
    return data


def latest_usable(data_dir: str) -> dict[str, tuple]:
    best: dict[str, tuple] = {}
    for r in table(data_dir, "responses"):
        data = decode(r["status"], r["body"])
        if data is None:
            continue
        key = (r["fetched_at"], r["response_id"])
        if r["request_id"] not in best or key > best[r["request_id"]][0]:
            best[r["request_id"]] = (key, data)
    return best


def raw_candidates(data_dir: str) -> list[tuple]:
    out = []
    for request, (_, data) in latest_usable(data_dir).items():
        for row in data:
            n = [nodes(row[i]) for i in (0, 1, 2, 4, 5)]
            out.append((request, n[0][0].strip(), n[1][1].strip(), int(n[2][1]), n[3][0].strip(), n[4][0].strip()))
    return out


def tier_of(request_id: str) -> str:
    if "dprdkabko" in request_id:
        return "DPRD KABUPATEN/KOTA"
    if re.search(r"dcs.dprprov", request_id, flags=re.S):
        return "DPRD PROVINSI"
    return "DPR RI"


def candidates(data_dir: str) -> list[tuple]:
    return [(party.upper(), tier_of(req), district, pos, name, "LAKI-LAKI" if gender == "LAKI - LAKI" else gender)
            for req, party, district, pos, name, gender in raw_candidates(data_dir)]


def quota_report(data_dir: str) -> list[tuple]:
    groups: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
    for party, tier, district, _, _, gender in candidates(data_dir):
        key = (party, tier, re.sub(r"KOTA |KAB ", "", district, count=1, flags=re.S))
        g = groups[key]
        g[0] += 1
        g[1] += gender == "LAKI-LAKI"
        g[2] += gender == "PEREMPUAN"
    seats = defaultdict(list)
    for tier, district, n in seat_allocations(data_dir):
        seats[(tier, district)].append(n)
    out = []
    for (party, tier, district), (n, men, women) in groups.items():
        exact = Decimal(n) * Decimal("0.3")
        required = exact.to_integral_value(ROUND_CEILING)
        row = (party, tier, district, n, men, women)
        quota = (float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP)), float(required), float(women // int(required)))
        for s in seats.get((tier, district), [None]):
            ratio = None if not s else n / s
            out.append(row + (s, ratio) + quota)
    return out


def multiset(rows) -> Counter:
    return Counter(tuple(r) for r in rows)
