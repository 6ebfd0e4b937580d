"""Jobs: operator compositions that read a folder of input tables, and the
end-to-end post-processing of finished runs."""
