-- Every document of the indexes whose name starts with user_profiles.
SELECT index_name, doc_id, gender, email, nationality, phone, first_name, last_name,
       timezone_desc, city, country, timezone('UTC', indexed_at) AS indexed_at
FROM profile_docs
WHERE starts_with(index_name, 'user_profiles')
