"""Election constants shared by all jobs.

Values here must equal the data's own spelling, so they are stated
plainly, in one place.
"""

from decimal import Decimal

# Legislature tiers as spelled in the code sheets.
TIER_NATIONAL = "DPR RI"
TIER_PROVINCIAL = "DPRD PROVINSI"
TIER_LOCAL = "DPRD KABUPATEN/KOTA"
TIERS = (TIER_NATIONAL, TIER_PROVINCIAL, TIER_LOCAL)

# Endpoint slug of the candidate-list service for each tier.
TIER_ENDPOINTS = {
    TIER_NATIONAL: "dcs_dpr",
    TIER_PROVINCIAL: "dcs_dprprov",
    TIER_LOCAL: "dcs_dprdkabko",
}

# Path prefix of a request for each endpoint slug (the local one differs).
ENDPOINT_PREFIXES = {
    "dcs_dpr": "dcs_dpr",
    "dcs_dprprov": "dcs_dprprov",
    "dcs_dprdkabko": "dcs_dprd",
}

# Query parameter that carries the district code in a request id.
CODE_PARAMETER = "?kode_dapil="

# Recovering the tier from a request id: SQL LIKE patterns tested in
# order, first match wins; anything else is national.
TIER_FROM_REQUEST = (
    ("%dprdkabko%", TIER_LOCAL),
    ("%dcs_dprprov%", TIER_PROVINCIAL),
)
TIER_FROM_REQUEST_DEFAULT = TIER_NATIONAL

# Seat pages: the URL path suffix that names the tier of the page.
SEAT_PAGE_SUFFIXES = {
    "Dapil_dpr": TIER_NATIONAL,
    "Dapil_dpr_prov": TIER_PROVINCIAL,
}

# Gender values of the candidate lists.
MALE = "LAKI-LAKI"
FEMALE = "PEREMPUAN"
MALE_SPACED = "LAKI - LAKI"

# Regency or city marker removed from a local area name on the seat side
# (Java regex; first match only, the dot is a wildcard).
SEAT_AREA_MARKER = "KAB. |KOTA "

# Marker removed from a candidate district label to form its seat key
# (Java regex; first match only, case-sensitive).
CANDIDATE_AREA_MARKER = "KOTA |KAB "

# Pagination footer of the local seat sheets, with N the entry count.
SEAT_SHEET_FOOTER = r"^Menampilkan 1 sampai (\d+) dari \1 entri$"

# Column headers of the code sheets.
CODE_COLUMN = "kode dapil"
TIER_COLUMN = "jenis dapil"
PROVINCE_COLUMN = "PROVINSI"
NAME_COLUMN = "nama dapil"

# Column headers of the local seat sheets.
AREA_CODE_COLUMN = "KODE KABUPATEN/ KOTA"
AREA_NAME_COLUMN = "KABUPATEN/KOTA"
AREA_TOTAL_COLUMN = "JUMLAH KURSI"
LOCAL_DISTRICTS = tuple(range(1, 10))
SEAT_COLUMN_TEMPLATE = "Alokasi Kursi Dapil {}"

# Column headers of the seat tables on seat pages (case ignored).
PAGE_DISTRICT_COLUMN = "dapil"
PAGE_SEATS_COLUMN = "JUMLAH KURSI"

# Required share of women on a party list, as an exact decimal.
WOMEN_SHARE = Decimal("0.3")

# Cell and text-node positions (cell, node) of the candidate fields in a
# row of the candidate-list payload, zero-based.
FIELD_POSITIONS = {
    "party": (0, 0),
    "district": (1, 1),
    "list_position": (2, 1),
    "name": (4, 0),
    "gender": (5, 0),
}

# The same for a candidate's place of residence, which may be missing.
DOMICILE_POSITION = (6, 1)

# Column of the seat pages that lists a district's areas, between commas.
PAGE_AREAS_COLUMN = "wilayah"

# Column of the seat pages that names the province.
PAGE_PROVINCE_COLUMN = "provinsi"
