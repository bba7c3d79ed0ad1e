-- uses: prescription_lines
FROM prescription_lines
