-- Workbook files of the upload folders: .xlsm in any case, no lock or hidden files.
SELECT file_id, marketplace, path FROM (
SELECT file_id, marketplace, folder || '/' || file_name AS path, file_name
FROM pl_files
WHERE lower(file_name) LIKE '%.xlsm' AND NOT starts_with(file_name, '~$') AND NOT starts_with(file_name, '.')
)
