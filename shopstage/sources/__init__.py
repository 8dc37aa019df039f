"""Reading raw feeds: table discovery, feed selection and brand/store tagging."""
