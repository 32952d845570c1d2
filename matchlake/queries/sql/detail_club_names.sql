-- uses: flat_lines, source_club_names
SELECT raw_name FROM source_club_names UNION SELECT fields[3] FROM flat_lines
