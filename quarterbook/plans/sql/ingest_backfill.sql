SELECT resource_name AS file_name, resource_id, size_bytes, sha256
FROM fetchable
QUALIFY row_number() OVER (PARTITION BY resource_name ORDER BY dataset_id DESC, entry_no DESC) = 1
