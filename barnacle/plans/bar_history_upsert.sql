WITH {{history}}
SELECT * FROM history
