SELECT id AS provider_id, name AS provider_name, slug AS provider_slug, is_active FROM providers
