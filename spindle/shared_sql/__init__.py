"""Parts that several of the library's SQL statements build on."""
