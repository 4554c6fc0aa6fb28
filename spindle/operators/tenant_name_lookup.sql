-- Display name of each request's tenant.
-- Builds on: decoded_requests
SELECT d.message_id, d.ent_id, t.ent_name, t.ent_id IS NOT NULL AS has_tenant
FROM decoded d LEFT JOIN tenants t ON t.ent_id = d.ent_id WHERE d.is_valid AND d.ent_id IS NOT NULL
