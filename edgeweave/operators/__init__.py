"""DataFrame -> DataFrame operators over follow edges."""
