"""URIs and code formats of the standard code systems."""

ICD_10_CM = "http://hl7.org/fhir/sid/icd-10-cm"
CPT = "http://www.ama-assn.org/go/cpt"
LOINC = "http://loinc.org"
PROCESS_PRIORITY = "http://terminology.hl7.org/CodeSystem/processpriority"
CONDITION_CLINICAL = "http://terminology.hl7.org/CodeSystem/condition-clinical"
CONDITION_VERIFICATION = "http://terminology.hl7.org/CodeSystem/condition-ver-status"
ACT_CODE = "http://terminology.hl7.org/CodeSystem/v3-ActCode"

# Regexes matching a complete code, keyed by the substring that identifies the code system in a URI.
CODE_PATTERNS = {
    "icd": r"[A-Z]\d{2}(\.\d{1,4})?",
    "cpt": r"\d{5}[A-Z]?",
    "loinc": r"\d{4,5}-\d",
}
