"""Column expressions: seeded hashes, id normalisation and the scalar maths of scoring."""
