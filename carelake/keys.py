"""Key columns shared by most tables.

Batch, patient and resource ids are not unique across tenants, so every join and grouping key starts with the tenant.
"""

TENANT = "tenant_id"
BATCH_KEY = [TENANT, "batch_id"]
BATCH_TYPE_KEY = [*BATCH_KEY, "resource_type"]
PATIENT_KEY = [TENANT, "patient_id"]
