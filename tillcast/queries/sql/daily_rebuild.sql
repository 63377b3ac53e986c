-- uses: features_of_other_lines
SELECT * EXCLUDE (source) FROM features_of_other_lines WHERE source = 'feed'
