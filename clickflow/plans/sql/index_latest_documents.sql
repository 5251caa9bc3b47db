-- The twenty most recently written user_profiles* documents, newest first.
SELECT CAST(row_number() OVER (ORDER BY indexed_at DESC NULLS LAST, doc_id, index_name) AS INTEGER) AS rank,
       index_name, doc_id, email, first_name, last_name, timezone('UTC', indexed_at) AS indexed_at
FROM profile_docs
WHERE starts_with(index_name, 'user_profiles')
ORDER BY indexed_at DESC NULLS LAST, doc_id, index_name
LIMIT 20
