"""Labelled pages of common layouts, from which main text is learned beside a corpus's own pages.

All pages are made up.  "y" marks an element whose text is main content, "n" one inside it
that is not; an element without a mark follows its parent.
"""

LABELLED_PAGES = [
    """<body><header class="masthead"><h1>Site name</h1></header><div class="menu"><ul><li><a>Home</a><li><a>News</a></ul></div>
    <div id="content" y><h2>A long title</h2><p>The first paragraph, with some words.</p><p>Another one, which is longer.</p>
    <div class="share" n><a>Share</a></div></div><div class="sidebar"><h3>Related</h3><p>Some other story</p></div></body>""",
    """<body><div class="cookie-notice"><p>This site stores data. Please agree to go on.</p></div><article y><header y><h1>Title</h1>
    </header><p>Text of the story, sentence one.</p><blockquote>Quoted words.</blockquote><ul><li>One point</li></ul>
    <aside n><p>Read this too</p></aside><form n><p>Sign up</p></form></article><section class="comments"><h2>Comments</h2>
    <article class="comment"><p>I liked this story, well done.</p></article></section><footer><p>Copyright</p></footer></body>""",
    """<body><table><tr><td class="nav"><a>One</a> <a>Two</a></td><td y><p>Body text in a table, as on old pages.</p><p>More of it here.</p>
    </td></tr></table><div class="footer">All rights reserved</div></body>""",
    """<body><main y><h1>Name</h1><section><p>Words, and more words.</p></section><div class="ad" n>Buy this now</div><p>And an end.</p></main>
    <div class="widget"><p>Latest posts</p></div><div class="comments"><div><p>A reader wrote this, at some length.</p></div></div></body>""",
    """<body><div><div><h1 y>Title</h1><p y>Plain page without any names, only paragraphs.</p><p y>It has a second one.</p></div></div>
    <div><a>Contact</a> <a>Imprint</a></div></body>""",
    """<body><p y>Only a paragraph of text here, nothing else.</p></body>""",
    """<body><div y>Text right in a division, without paragraphs, over many words.<br>And a line.</div><nav><a>Up</a></nav></body>""",
    # A form around the whole page.
    """<body><form id="pageForm"><div class="topbar menu"><a>Start</a> <a>Services</a> <a>Press</a></div><div class="inner" y><h1>Roads closed</h1>
    <p>The bridge stays shut until the water falls, the council said.</p><p>Buses take the long way round the lake meanwhile.</p></div>
    <div class="footer">Council office, open on weekdays</div></form></body>""",
    # A frame named for the sidebar it holds.
    """<body class="sidebar-right"><div class="wrapper sidebar-layout"><div class="column" y><h1>How to prune</h1><p>Cut above a bud, at a slant,
    so that rain runs off it.</p><p>Old wood goes first; keep five strong shoots.</p></div><div class="sidebar"><ul><li><a>Roses</a></li>
    <li><a>Hedges</a></li></ul><p>Ask our gardeners</p></div></div></body>""",
    # A journal with theme classes, and comments longer than the story.
    """<body class="single comments-open"><div id="page"><header class="site-header"><a>My journal</a></header><div id="primary" class="content-area">
    <main y><article class="post has-comments"><header class="entry-header" y><h1>A walk</h1></header><div class="entry-content"><p>We went up the hill
    at dawn.</p></div><footer class="entry-footer" n>Filed under <a>walks</a></footer></article></main><div id="comments" class="comments-area">
    <ol><li class="comment"><div class="comment-body"><p>Lovely, I went there as a child with my brothers, every summer that I can remember.</p></div></li>
    <li class="comment"><div class="comment-body"><p>Which path did you take? The lower one was washed out when we tried it.</p></div></li></ol></div></div>
    <aside class="widget-area"><h2>Archive</h2><a>May</a></aside></div></body>""",
    # Readers' words under another name, after the text and apart from it.
    """<body><div class="text" y><h1>New timetable</h1><p>Trains run every half hour from Monday, and later at night.</p></div>
    <div class="discussion"><h3>What readers say</h3><p>About time, I waited an hour last week.</p><p>Mine was late again.</p></div></body>""",
    # A paper, in which a discussion is a chapter.
    """<body><div class="header"><a>Journal of soils</a></div><div class="paper" y><h1>Clay and rain</h1><section id="results"><h2>Results</h2>
    <p>Clay held twice the water of sand in all plots.</p></section><section id="discussion"><h2>Discussion</h2><p>The gap may narrow in wet
    years, as earlier work found.</p></section></div><div class="footer"><a>Terms</a></div></body>""",
    # Names that say nothing.
    """<body><div class="c1"><div class="x9"><a>Shop</a><a>Help</a><a>Account</a></div><div class="k2"><div class="k3" y><h1>Kettle review</h1>
    <p>It boils a litre in two minutes, quietly, and pours without a drip.</p><p>The lid is stiff at first.</p></div><div class="k4"><a>Next: toasters</a>
    <a>Next: pans</a></div></div><div class="z1"><a>Jobs</a> <a>Press</a></div></div></body>""",
    # Lists that belong to the text.
    """<body><nav><ul><li><a>Soups</a></li><li><a>Cakes</a></li></ul></nav><div class="recipe" y><h1>Leek soup</h1><ul><li>Three leeks, washed</li>
    <li>A litre of stock</li></ul><ol><li>Fry the leeks gently.</li><li>Add the stock and wait.</li></ol><div class="newsletter" n><p>Get recipes
    by mail</p></div></div><div class="related"><h3>You may like</h3><a>Onion soup</a></div></body>""",
    # A manual beside its table of contents.
    """<body><div class="page with-menu"><div class="menu"><ul><li><a>Install</a></li><li><a>Run</a></li></ul></div><div class="document" y><h1>Install</h1>
    <p>Unpack the archive, then run the set-up.</p><pre>setup --all</pre><table><tr><th>Option</th><td>Meaning</td></tr></table></div></div></body>""",
    # Readers' answers below the text, under names that chapters have too.
    """<body><nav><a>Front page</a></nav><div class="post-text" y><h1>Why we moved</h1><p>The old house had no light in winter.</p><p>The new one
    stands on a hill.</p></div><div id="responses"><h3>Two responses</h3><p>Good luck there.</p><p>Send pictures when you can.</p></div></body>""",
    """<body><main y><h2>Exam dates</h2><p>All exams start at nine in the large hall.</p></main><section class="discussion"><p>Is the list of rooms out
    yet?</p><p>Not before Friday, they told me.</p></section><aside><p>Library hours</p></aside><footer><p>School office</p></footer></body>""",
    # A notice of some length over a short text.
    """<body><div class="cookie-banner"><p>We use cookies to count visits and to show you what suits you. Do you accept them all?</p></div>
    <div class="page-content" y><p>The pool opens in May.</p><p>Bring a towel and a coin for the locker.</p></div><footer>Town baths</footer></body>""",
]
