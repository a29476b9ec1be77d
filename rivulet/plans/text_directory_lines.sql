-- The line table of the directory source, every file included.
SELECT path, line_no, file_mtime, line FROM file_lines
