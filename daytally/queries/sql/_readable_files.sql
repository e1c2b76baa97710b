-- The model files that are one whole JSON object, with that object as "doc".
SELECT *
FROM (SELECT *, try_cast(metadata_json AS JSON) AS doc FROM model_files)
WHERE json_type(doc) = 'OBJECT'
