"""Runtime support for the operators: sessions, file I/O, scratch storage and size estimates."""
