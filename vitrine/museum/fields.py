"""Field maps and source names of the two museum sources."""

from __future__ import annotations

MET = "met_museum"
AIC = "art_institute_chicago"

# Header of the CSV export's id column.
CSV_ID_HEADER = "Object ID"

# The 48 CSV export headers, in file order, with the column name each maps to.
CSV_HEADER_MAP = [
    ("Object Number", "object_number"),
    ("Is Highlight", "is_highlight"),
    ("Is Public Domain", "is_public_domain"),
    ("Department", "department"),
    ("AccessionYear", "accession_year"),
    ("Object Name", "object_name"),
    ("Title", "title"),
    ("Culture", "culture"),
    ("Period", "period"),
    ("Dynasty", "dynasty"),
    ("Reign", "reign"),
    ("Portfolio", "portfolio"),
    ("Artist Role", "artist_role"),
    ("Artist Display Name", "artist_display_name"),
    ("Artist Display Bio", "artist_display_bio"),
    ("Artist Alpha Sort", "artist_alpha_sort"),
    ("Artist Nationality", "artist_nationality"),
    ("Artist Begin Date", "artist_begin_date"),
    ("Artist End Date", "artist_end_date"),
    ("Artist Gender", "artist_gender"),
    ("Artist ULAN URL", "artist_ulan_url"),
    ("Artist Wikidata URL", "artist_wikidata_url"),
    ("Object Date", "object_date"),
    ("Object Begin Date", "object_begin_date"),
    ("Object End Date", "object_end_date"),
    ("Medium", "medium"),
    ("Dimensions", "dimensions"),
    ("Credit Line", "credit_line"),
    ("Geography Type", "geography_type"),
    ("City", "city"),
    ("State", "state"),
    ("County", "county"),
    ("Country", "country"),
    ("Region", "region"),
    ("Subregion", "subregion"),
    ("Locale", "locale"),
    ("Locus", "locus"),
    ("Excavation", "excavation"),
    ("River", "river"),
    ("Classification", "classification"),
    ("Rights and Reproduction", "rights_and_reproduction"),
    ("Link Resource", "link_resource"),
    ("Object Wikidata URL", "object_wikidata_url"),
    ("Metadata Date", "metadata_date"),
    ("Repository", "repository"),
    ("Tags", "tags"),
    ("Tags AAT URL", "tags_aat_url"),
    ("Tags Wikidata URL", "tags_wikidata_url"),
]

CSV_FIELDS = [name for _, name in CSV_HEADER_MAP]

# The ten artist columns: parallel '|'-separated lists aligned by position.
ARTIST_LISTS = [
    "artist_display_name", "artist_role", "artist_display_bio", "artist_alpha_sort",
    "artist_nationality", "artist_begin_date", "artist_end_date", "artist_gender",
    "artist_ulan_url", "artist_wikidata_url",
]

# Base of the Getty ULAN authority URL built from a numeric id.
ULAN_URL_BASE = "http://vocab.getty.edu/page/ulan/"

# Image-service URL of the JSON source: base + image id + size suffix.
IIIF_BASE = "https://www.artic.edu/iiif/2/"
IIIF_LARGE = "/full/843,/0/default.jpg"
IIIF_SMALL = "/full/200,/0/default.jpg"

CONTROL_COLUMNS = [
    "object_id", "enrichment_status", "last_enriched_at", "metadata_date",
    "has_primary_image", "image_status", "last_head_check_at", "claimed_by_batch",
    "claimed_at", "enrichment_error",
]
