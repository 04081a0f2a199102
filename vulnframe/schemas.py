"""Fixed schemas, natural keys and label domains of the vulnerability store.

Every read in the library goes through an explicit schema: landed feed pages,
the five stored record tables and the request log. Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(3, 1)

# ---------------------------------------------------------------- stored tables

AUDIT_FIELDS = [
    T.StructField("_created_at", T.TimestampType()),
    T.StructField("_modified_at", T.TimestampType()),
]

CVES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("last_modified_at", T.TimestampType()),
    T.StructField("source_identifier", T.StringType()),
    T.StructField("vuln_status", T.StringType()),
    *AUDIT_FIELDS,
])

IMPACT_VALUE_COLUMNS = [
    "base_score", "base_severity", "vector_string", "access_vector", "access_complexity",
    "authentication", "confidentiality_impact", "integrity_impact", "availability_impact",
    "exploitability_score", "impact_score", "ac_insuf_info", "obtain_all_privilege",
    "obtain_user_privilege", "obtain_other_privilege", "user_interaction_required",
]

CVE_IMPACT = T.StructType([
    T.StructField("cve_id", T.StringType()),
    T.StructField("version", DEC),
    T.StructField("base_score", DEC),
    T.StructField("base_severity", T.StringType()),
    T.StructField("vector_string", T.StringType()),
    T.StructField("access_vector", T.StringType()),
    T.StructField("access_complexity", T.StringType()),
    T.StructField("authentication", T.StringType()),
    T.StructField("confidentiality_impact", T.StringType()),
    T.StructField("integrity_impact", T.StringType()),
    T.StructField("availability_impact", T.StringType()),
    T.StructField("exploitability_score", DEC),
    T.StructField("impact_score", DEC),
    T.StructField("ac_insuf_info", T.BooleanType()),
    T.StructField("obtain_all_privilege", T.BooleanType()),
    T.StructField("obtain_user_privilege", T.BooleanType()),
    T.StructField("obtain_other_privilege", T.BooleanType()),
    T.StructField("user_interaction_required", T.BooleanType()),
    *AUDIT_FIELDS,
])

CVE_DESCRIPTION = T.StructType([
    T.StructField("cve_id", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("value", T.StringType()),
    *AUDIT_FIELDS,
])

CVE_CPE = T.StructType([
    T.StructField("cve_id", T.StringType()),
    T.StructField("match_criteria_id", T.StringType()),
    T.StructField("flag_vulnerable", T.BooleanType()),
    T.StructField("cpe23_uri", T.StringType()),
    *AUDIT_FIELDS,
])

CVE_REFERENCES = T.StructType([
    T.StructField("cve_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("source", T.StringType()),
    *AUDIT_FIELDS,
])

TABLES = {
    "cves": CVES,
    "cve_impact": CVE_IMPACT,
    "cve_description": CVE_DESCRIPTION,
    "cve_cpe": CVE_CPE,
    "cve_references": CVE_REFERENCES,
}

# Natural key of each stored table; the child tables hang off cves by cve_id.
KEYS = {
    "cves": ["id"],
    "cve_impact": ["cve_id", "version"],
    "cve_description": ["cve_id", "lang"],
    "cve_cpe": ["cve_id", "match_criteria_id"],
    "cve_references": ["cve_id", "url"],
}

CHILD_TABLES = ["cve_impact", "cve_description", "cve_cpe", "cve_references"]

# Columns declared NOT NULL (audit columns are always set by the loader).
REQUIRED = {
    "cves": ["id", "published_at", "last_modified_at", "source_identifier", "vuln_status"],
    "cve_impact": ["cve_id", "version", "base_score", "vector_string"],
    "cve_description": ["cve_id", "lang", "value"],
    "cve_cpe": ["cve_id", "match_criteria_id", "flag_vulnerable", "cpe23_uri"],
    "cve_references": ["cve_id", "url"],
}

# Maximum lengths of the bounded text columns.
MAX_LENGTH = {
    "cves": {"id": 20},
    "cve_impact": {"cve_id": 20},
    "cve_description": {"cve_id": 20},
    "cve_cpe": {"cve_id": 20, "match_criteria_id": 50},
    "cve_references": {"cve_id": 20},
}

# Enumerated label domains, in their declared order (the order reports sort by).
VULN_STATUS = ["Analyzed", "Awaiting Analysis", "Modified", "Received", "Rejected",
               "Undergoing Analysis"]
SEVERITY = ["NONE", "LOW", "MEDIUM", "HIGH", "CRITICAL"]
ACCESS_VECTOR = ["ADJACENT_NETWORK", "LOCAL", "NETWORK", "PHYSICAL"]
ACCESS_COMPLEXITY = ["LOW", "MEDIUM", "HIGH"]
AUTHENTICATION = ["MULTIPLE", "HIGH", "NONE", "SINGLE", "LOW"]
IMPACT_LEVEL = ["COMPLETE", "NONE", "PARTIAL", "HIGH", "LOW"]

DOMAINS = {
    "cves": {"vuln_status": VULN_STATUS},
    "cve_impact": {
        "base_severity": SEVERITY,
        "access_vector": ACCESS_VECTOR,
        "access_complexity": ACCESS_COMPLEXITY,
        "authentication": AUTHENTICATION,
        "confidentiality_impact": IMPACT_LEVEL,
        "integrity_impact": IMPACT_LEVEL,
        "availability_impact": IMPACT_LEVEL,
    },
}

# ------------------------------------------------------------------ landed feed

FEED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


# Page envelope. Records stay raw JSON text so that one malformed record cannot
# invalidate its page and so rejected records can be quarantined verbatim.
# resultsPerPage and totalResults are read as text and checked afterwards, so a
# non-integer header value nulls that field instead of failing the page.
PAGE = T.StructType([
    T.StructField("resultsPerPage", T.IntegerType()),
    T.StructField("startIndex", T.LongType()),
    T.StructField("totalResults", T.LongType()),
    T.StructField("vulnerabilities", T.ArrayType(T.StringType())),
])

# Numbers inside a metric entry are read as their JSON text and converted with
# an exact decimal check, so 7.55 is reported rather than silently rounded.
CVSS_DATA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("baseScore", T.StringType()),
    T.StructField("baseSeverity", T.StringType()),
    T.StructField("vectorString", T.StringType()),
    T.StructField("accessVector", T.StringType()),
    T.StructField("accessComplexity", T.StringType()),
    T.StructField("authentication", T.StringType()),
    T.StructField("attackVector", T.StringType()),
    T.StructField("attackComplexity", T.StringType()),
    T.StructField("privilegesRequired", T.StringType()),
    T.StructField("confidentialityImpact", T.StringType()),
    T.StructField("integrityImpact", T.StringType()),
    T.StructField("availabilityImpact", T.StringType()),
])

METRIC = T.StructType([
    T.StructField("cvssData", CVSS_DATA),
    T.StructField("baseSeverity", T.StringType()),
    T.StructField("exploitabilityScore", T.StringType()),
    T.StructField("impactScore", T.StringType()),
    T.StructField("acInsufInfo", T.BooleanType()),
    T.StructField("obtainAllPrivilege", T.BooleanType()),
    T.StructField("obtainUserPrivilege", T.BooleanType()),
    T.StructField("obtainOtherPrivilege", T.BooleanType()),
    T.StructField("userInteractionRequired", T.BooleanType()),
])

CPE_MATCH = T.StructType([
    T.StructField("matchCriteriaId", T.StringType()),
    T.StructField("criteria", T.StringType()),
    T.StructField("vulnerable", T.BooleanType()),
])

CVE_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("published", T.StringType()),
    T.StructField("lastModified", T.StringType()),
    T.StructField("sourceIdentifier", T.StringType()),
    T.StructField("vulnStatus", T.StringType()),
    T.StructField("descriptions", T.ArrayType(T.StructType([
        T.StructField("lang", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField("metrics", T.StructType([
        T.StructField("cvssMetricV2", T.ArrayType(METRIC)),
        T.StructField("cvssMetricV30", T.ArrayType(METRIC)),
        T.StructField("cvssMetricV31", T.ArrayType(METRIC)),
    ])),
    T.StructField("configurations", T.ArrayType(T.StructType([
        T.StructField("nodes", T.ArrayType(T.StructType([
            T.StructField("cpeMatch", T.ArrayType(CPE_MATCH)),
        ]))),
    ]))),
    T.StructField("references", T.ArrayType(T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("source", T.StringType()),
    ]))),
])

RECORD = T.StructType([T.StructField("cve", CVE_RECORD)])

# Match criteria with their version bounds, the only part read of records sent for them.
RANGE_RECORD = T.StructType([T.StructField("cve", T.StructType([
    T.StructField("configurations", T.ArrayType(T.StructType([
        T.StructField("nodes", T.ArrayType(T.StructType([
            T.StructField("cpeMatch", T.ArrayType(T.StructType([
                T.StructField(name, T.StringType()) for name in (
                    "matchCriteriaId", "criteria", "versionStartIncluding", "versionStartExcluding",
                    "versionEndIncluding", "versionEndExcluding")]))),
        ]))),
    ]))),
]))])

# ------------------------------------------------------------------ request log

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("cve_id", T.StringType()),
    T.StructField("min_published_at", T.StringType()),
    T.StructField("max_published_at", T.StringType()),
    T.StructField("client_addr", T.StringType()),
])

# ------------------------------------------------------------ installed software

INVENTORY = T.StructType([
    T.StructField("install_id", T.LongType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("version", T.StringType()),
])

ALL_SCHEMAS = {**TABLES, "feed_files": FEED_FILES, "range_files": FEED_FILES,
               "api_requests": API_REQUESTS, "inventory": INVENTORY}
