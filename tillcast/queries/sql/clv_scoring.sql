-- All columns but the two predictions and the drawn country.
-- uses: features_of_other_lines
SELECT * EXCLUDE (source) FROM features_of_other_lines WHERE source = 'extract_file'
