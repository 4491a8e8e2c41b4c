"""DuckDB reference SQL for extracting progress note text."""

PROGRESS_NOTE_TEXT = r"""
WITH notes AS (
    SELECT document_id, order_id,
           array_to_string([chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(file_bytes), '..')], '')
               AS latin1
    FROM order_documents WHERE isactive = 1 AND starts_with(documentpath, 'progress_notes_')),
shown AS (
    SELECT *, [regexp_replace(line[2:-5], '\\([()\\])', '\1', 'g')
               FOR line IN string_split(latin1, chr(10)) IF line LIKE '(%) Tj'] AS lines
    FROM notes)
SELECT document_id, order_id, coalesce(len(lines), 0)::INTEGER AS line_count,
       CASE WHEN len(lines) > 0 THEN array_to_string(lines, chr(10)) END AS note_text
FROM shown
"""
