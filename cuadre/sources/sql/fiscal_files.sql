-- The XML files of the shared folder, with the uuid that their name claims.
SELECT *, upper(left(base_name, -4)) AS uuid
FROM (SELECT *, string_split(path, '/')[-1] AS base_name FROM folder_files)
WHERE lower(base_name) LIKE '%.xml'
