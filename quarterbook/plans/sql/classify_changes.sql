SELECT resource_id, dataset_id, resource_name, url, last_modified, change_status FROM classified
