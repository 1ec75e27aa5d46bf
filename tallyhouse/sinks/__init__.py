"""Writers that publish tables and views."""
