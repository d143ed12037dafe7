-- The quarantine without its payloads, whose spelling is open.
SELECT feed, file_path, file_row, errors AS reasons FROM checked_rows WHERE errors <> ''
