"""Reading landed tables and writing the tables jobs produce."""
