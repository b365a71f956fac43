SELECT * FROM boundary_values
