SELECT lower(string_split(f.path, '/')[-1]) AS file_name, max(f.path) AS path,
    arg_max(f.content, f.path) AS content, octet_length(arg_max(f.content, f.path)) AS size,
    count(*) AS copies, count(DISTINCT f.content) AS versions
FROM folder_files f
GROUP BY 1
